WITH broken(child_table, child_column, missing_id, child_id) AS (
    SELECT 'dim_product', 'supplier_id', supplier_id, product_id FROM dim_product
    WHERE supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)
    UNION ALL
    SELECT 'fact_sales', 'customer_id', customer_id, fact_id FROM fact_sales
    WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
    UNION ALL
    SELECT 'fact_sales', 'seller_id', seller_id, fact_id FROM fact_sales
    WHERE seller_id NOT IN (SELECT seller_id FROM dim_seller)
    UNION ALL
    SELECT 'fact_sales', 'store_id', store_id, fact_id FROM fact_sales
    WHERE store_id NOT IN (SELECT store_id FROM dim_store)
    UNION ALL
    SELECT 'fact_sales', 'supplier_id', supplier_id, fact_id FROM fact_sales
    WHERE supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)
    UNION ALL
    SELECT 'fact_sales', 'product_id', product_id, fact_id FROM fact_sales
    WHERE product_id NOT IN (SELECT product_id FROM dim_product)
    UNION ALL
    SELECT 'fact_sales', 'sale_date_id', sale_date_id, fact_id FROM fact_sales
    WHERE sale_date_id NOT IN (SELECT date_id FROM dim_date)
)
SELECT child_table, child_column, missing_id,
    count(*) AS child_rows, min(child_id) AS first_child_id
FROM broken
WHERE missing_id IS NOT NULL
GROUP BY ALL
