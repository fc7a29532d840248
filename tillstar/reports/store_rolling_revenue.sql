WITH days AS (
    SELECT store_id, full_date AS sale_date,
        coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id
    GROUP BY ALL
)
SELECT store_id, today.sale_date, today.revenue,
    sum(if(today.sale_date - earlier.sale_date < 7, earlier.revenue, 0))::DECIMAL(22, 2)
        AS revenue_7d,
    sum(if(today.sale_date - earlier.sale_date < 28, earlier.revenue, 0))::DECIMAL(22, 2)
        AS revenue_28d,
    sum(earlier.revenue)::DECIMAL(22, 2) AS revenue_to_date
FROM days today JOIN days earlier USING (store_id)
WHERE earlier.sale_date <= today.sale_date
GROUP BY ALL
