WITH products AS (
    SELECT product_id, product_name, category, count(fact_id) AS facts,
        coalesce(sum(sale_quantity), 0)::BIGINT AS units,
        coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
    FROM dim_product LEFT JOIN fact_sales USING (product_id)
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER best_first AS revenue_position,
        sum(revenue) OVER best_first - revenue AS earlier,
        sum(greatest(revenue, 0)) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (earlier, total),
    CASE WHEN revenue > 0 AND earlier < 0.8 * total THEN 'A'
         WHEN revenue > 0 AND earlier < 0.95 * total THEN 'B'
         ELSE 'C' END AS abc_class
FROM placed
