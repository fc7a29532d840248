WITH sales AS (
    SELECT fact_id, sale_total_price, category, date_trunc('month', full_date)::DATE AS sale_month
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id LEFT JOIN dim_product USING (product_id)
), calendar AS (
    SELECT category, unnest(
        (SELECT generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH) FROM sales)
    )::DATE AS month_start
    FROM (SELECT DISTINCT category FROM sales)
), months AS (
    SELECT calendar.category, month_start, count(fact_id) AS facts,
        coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
    FROM calendar
    LEFT JOIN sales
        ON sale_month = month_start AND sales.category IS NOT DISTINCT FROM calendar.category
    GROUP BY ALL
)
SELECT *,
    lag(revenue, 1) OVER in_time AS previous_month_revenue,
    lag(revenue, 12) OVER in_time AS previous_year_revenue,
    (sum(revenue) OVER in_year)::DECIMAL(22, 2) AS year_to_date,
    CASE WHEN previous_month_revenue > 0
         THEN (revenue - previous_month_revenue)::DOUBLE / previous_month_revenue
    END AS month_growth
FROM months
WINDOW in_time AS (PARTITION BY category ORDER BY month_start),
    in_year AS (PARTITION BY category, year(month_start) ORDER BY month_start)
