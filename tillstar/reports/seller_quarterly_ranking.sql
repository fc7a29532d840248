WITH quarters AS (
    SELECT seller_id, date_trunc('quarter', full_date)::DATE AS quarter_start, seller_email,
        count(*) AS facts, coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales JOIN dim_seller USING (seller_id) JOIN dim_date ON date_id = sale_date_id
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY quarter_start ORDER BY revenue DESC) AS revenue_rank
    FROM quarters
)
SELECT ranked.*, earlier.revenue_rank AS previous_rank
FROM ranked LEFT JOIN ranked earlier
    ON earlier.seller_id = ranked.seller_id
    AND earlier.quarter_start + INTERVAL 3 MONTHS = ranked.quarter_start
