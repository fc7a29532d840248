WITH orphans(table_name, member_id, natural_key) AS (
    SELECT 'dim_customer', customer_id, customer_email::VARCHAR
    FROM dim_customer ANTI JOIN fact_sales ON fact_sales.customer_id = dim_customer.customer_id
    UNION ALL
    SELECT 'dim_seller', seller_id, seller_email::VARCHAR
    FROM dim_seller ANTI JOIN fact_sales ON fact_sales.seller_id = dim_seller.seller_id
    UNION ALL
    SELECT 'dim_store', store_id, store_key::VARCHAR
    FROM dim_store ANTI JOIN fact_sales ON fact_sales.store_id = dim_store.store_id
    UNION ALL
    SELECT 'dim_supplier', supplier_id, supplier_key::VARCHAR
    FROM dim_supplier ANTI JOIN fact_sales ON fact_sales.supplier_id = dim_supplier.supplier_id
    UNION ALL
    SELECT 'dim_product', product_id, product_key::VARCHAR
    FROM dim_product ANTI JOIN fact_sales ON fact_sales.product_id = dim_product.product_id
    UNION ALL
    SELECT 'dim_date', date_id, full_date::VARCHAR
    FROM dim_date ANTI JOIN fact_sales ON fact_sales.sale_date_id = dim_date.date_id
)
SELECT *,
    table_name = 'dim_supplier' AND EXISTS (FROM dim_product WHERE supplier_id = member_id)
        AS still_referenced
FROM orphans
