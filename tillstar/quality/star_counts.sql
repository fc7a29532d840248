SELECT
    (SELECT count(*) FROM dim_customer) AS customer_count,
    (SELECT count(*) FROM dim_seller) AS seller_count,
    (SELECT count(*) FROM dim_store) AS store_count,
    (SELECT count(*) FROM dim_supplier) AS supplier_count,
    (SELECT count(*) FROM dim_product) AS product_count,
    (SELECT count(*) FROM dim_date) AS date_count,
    (SELECT count(*) FROM fact_sales) AS fact_count
