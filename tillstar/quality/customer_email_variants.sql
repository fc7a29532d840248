WITH customers AS (
    SELECT customer_id, customer_email, nullif(translate(
            regexp_replace(
                customer_email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
            ),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS normal_email,
        count(fact_id) AS facts
    FROM dim_customer LEFT JOIN fact_sales USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, customer_email, normal_email, min(customer_id) OVER person AS keep_id,
    count(*) OVER person AS variants, facts, (sum(facts) OVER person)::BIGINT AS group_facts
FROM customers
WHERE normal_email IS NOT NULL
WINDOW person AS (PARTITION BY normal_email)
QUALIFY variants > 1
