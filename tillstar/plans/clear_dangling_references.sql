-- uses: fk_violations
WITH held (child_table, child_id, child_column, missing_id) AS (
    SELECT 'dim_product', product_id, 'supplier_id', supplier_id FROM dim_product
    UNION ALL
    SELECT 'fact_sales', fact_id, name, value
    FROM (
        UNPIVOT fact_sales
        ON customer_id, seller_id, store_id, product_id, supplier_id, sale_date_id
    )
)
SELECT * FROM held SEMI JOIN fk_violations USING (child_table, child_column, missing_id)
