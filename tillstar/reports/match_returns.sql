WITH lines AS (
    SELECT fact_id, customer_id, product_id, full_date, sale_quantity
    FROM fact_sales LEFT JOIN dim_date ON date_id = sale_date_id
)
SELECT back.fact_id, back.customer_id, back.product_id, back.full_date AS return_date,
    -back.sale_quantity::BIGINT AS returned_units,
    bought.fact_id AS purchase_fact_id, bought.sale_quantity AS purchased_units,
    (back.full_date - bought.full_date)::INTEGER AS days_kept
FROM lines back
LEFT JOIN lines bought
    ON bought.customer_id = back.customer_id AND bought.product_id = back.product_id
    AND bought.sale_quantity > 0 AND bought.full_date <= back.full_date
WHERE back.sale_quantity < 0
QUALIFY 1 = row_number()
    OVER (PARTITION BY back.fact_id ORDER BY bought.full_date DESC, bought.fact_id DESC)
