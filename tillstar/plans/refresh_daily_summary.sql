-- uses: stage_new_facts
WITH sales AS (
    SELECT full_date AS sale_date, store_key, sale_quantity, sale_total_price, false AS is_new
    FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_date ON date_id = sale_date_id
    UNION ALL
    SELECT sale_date, store_key, sale_quantity, sale_total_price, true
    FROM accepted SEMI JOIN stage_new_facts USING (msg_offset)
)
SELECT sale_date, store_key, count(*) AS facts, count(*) FILTER (is_new) AS new_facts,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
FROM sales
GROUP BY ALL
