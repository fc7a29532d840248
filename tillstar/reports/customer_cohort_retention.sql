WITH sales AS (
    SELECT customer_id, sale_total_price, date_trunc('month', full_date)::DATE AS sale_month,
        min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id
    WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
