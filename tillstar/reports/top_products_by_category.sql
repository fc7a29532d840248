WITH years AS (
    SELECT year(full_date)::INTEGER AS sale_year, category, product_id, product_name,
        coalesce(sum(sale_quantity), 0)::BIGINT AS units,
        coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_date ON date_id = sale_date_id
    GROUP BY ALL
)
SELECT sale_year, category, (row_number() OVER best_first)::INTEGER AS place,
    product_id, product_name, units, revenue
FROM years
WINDOW best_first AS (
    PARTITION BY sale_year, category ORDER BY units DESC, revenue DESC, product_id
)
QUALIFY place <= 10
