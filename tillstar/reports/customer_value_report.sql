WITH customers AS (
    SELECT customer_id, customer_email, count(*) AS facts,
        coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue,
        median(sale_total_price::DOUBLE) AS median_sale,
        min(full_date) AS first_sale, max(full_date) AS last_sale,
        count(DISTINCT full_date) AS active_days
    FROM fact_sales JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_date ON date_id = sale_date_id
    GROUP BY ALL
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS quintile
FROM customers
