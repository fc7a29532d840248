SELECT store_id, product_id, count(*) AS facts,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue,
    min(full_date) AS first_sale,
    max(full_date - expiry_date)::INTEGER AS max_days_over
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_date ON date_id = sale_date_id
WHERE full_date > expiry_date
GROUP BY ALL
