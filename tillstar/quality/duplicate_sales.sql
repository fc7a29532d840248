SELECT *
FROM (
    SELECT customer_id, seller_id, store_id, product_id, sale_date_id, sale_quantity,
        sale_total_price, count(*) AS copies,
        min(fact_id) AS first_fact_id, max(fact_id) AS last_fact_id,
        (sum(sale_total_price) - max(sale_total_price))::DECIMAL(22, 2) AS excess_revenue
    FROM fact_sales
    GROUP BY ALL
)
WHERE copies > 1 AND COLUMNS(*) IS NOT NULL
