-- uses: decode_messages AS incoming, accepted
WITH activity AS (
    SELECT customer_id, max(full_date) AS last_sale, count(*) AS facts
    FROM fact_sales LEFT JOIN dim_date ON date_id = sale_date_id
    GROUP BY customer_id
), customers AS (
    SELECT *, greatest(created_at::DATE, last_sale) AS last_active,
        CASE WHEN last_active IS NULL OR DATE '2025-01-01' - last_active <= 365 THEN 'kept'
             WHEN customer_email IN (SELECT customer_email FROM accepted) THEN 'waiting'
             ELSE 'erased' END AS outcome
    FROM dim_customer LEFT JOIN activity USING (customer_id)
)
SELECT customer_id, last_active, outcome,
    CASE WHEN outcome != 'erased' THEN customer_email END AS customer_email,
    coalesce(facts, 0) AS facts_before,
    CASE WHEN outcome = 'erased' THEN 0 ELSE facts_before END AS facts_after
FROM customers
