WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, category
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE customer_id IS NOT NULL AND category IS NOT NULL
), holders(customer_id, categories, everybody) AS (
    SELECT customer_id, []::VARCHAR[], count(*) OVER () FROM bought GROUP BY customer_id
    UNION ALL
    SELECT customer_id, list_append(categories, category), everybody
    FROM holders JOIN bought USING (customer_id)
    WHERE coalesce(category > categories[-1], true)
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(0.02 * everybody, 10)
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS customers,
    count(*) / everybody AS support
FROM holders
WHERE len(categories) > 0
GROUP BY categories, everybody
