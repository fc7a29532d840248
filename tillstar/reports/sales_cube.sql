WITH sales AS (
    SELECT fact_sales.*, year(full_date)::INTEGER AS sale_year,
        dim_store.country AS store_country, category, pet_type
    FROM fact_sales
    LEFT JOIN dim_date ON date_id = sale_date_id
    LEFT JOIN dim_store USING (store_id)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_customer USING (customer_id)
)
SELECT grouping(sale_year, store_country, category, pet_type)::INTEGER AS rolled_up,
    sale_year, store_country, category, pet_type,
    count(*) AS facts,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
FROM sales
GROUP BY CUBE (sale_year, store_country, category, pet_type)
