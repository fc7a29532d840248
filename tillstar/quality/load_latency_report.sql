WITH delays AS (
    SELECT date_trunc('month', fact_sales.created_at)::DATE AS load_month,
        (fact_sales.created_at::DATE - full_date)::INTEGER AS days, sale_total_price
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id
    WHERE fact_sales.created_at IS NOT NULL
)
SELECT load_month, count(*) AS facts,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_days,
    max(days) AS max_days,
    count(*) FILTER (days > 7) AS late_facts,
    coalesce(sum(sale_total_price) FILTER (days > 7), 0)::DECIMAL(22, 2) AS late_revenue
FROM delays
GROUP BY load_month
