WITH customers AS (
    SELECT customer_id, translate(
        regexp_replace(
            customer_email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS email
    FROM dim_customer
), survivors AS (
    SELECT customer_id AS member_id,
        if(email = '', customer_id, min(customer_id) OVER (PARTITION BY email)) AS survivor_id
    FROM customers
)
SELECT survivor_id AS customer_id, count(DISTINCT member_id) AS members, count(fact_id) AS facts,
    count(fact_id) FILTER (member_id != survivor_id) AS moved_facts,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
FROM survivors LEFT JOIN fact_sales ON fact_sales.customer_id = member_id
GROUP BY survivor_id
