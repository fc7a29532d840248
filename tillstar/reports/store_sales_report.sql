WITH stores AS (
    SELECT store_id, store_name, country, count(fact_id) AS facts,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(sale_quantity), 0)::BIGINT AS units,
        coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue,
        avg(sale_total_price) AS average_sale
    FROM dim_store LEFT JOIN fact_sales USING (store_id)
    GROUP BY ALL
)
SELECT *,
    revenue::DOUBLE / nullif(greatest(sum(revenue) OVER (PARTITION BY country), 0), 0)
        AS country_share,
    rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS country_rank
FROM stores
