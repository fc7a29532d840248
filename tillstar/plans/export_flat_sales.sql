SELECT fact_id, event_id, full_date AS sale_date,
    coalesce(strftime(full_date, '%Y-%m'), 'unknown') AS sale_month,
    sale_quantity, sale_total_price,
    customer_email, age AS customer_age, dim_customer.country AS customer_country,
    pet_type AS customer_pet_type,
    seller_email, dim_seller.country AS seller_country,
    store_name, dim_store.city AS store_city, dim_store.country AS store_country,
    supplier_name, dim_supplier.country AS supplier_country,
    product_name, category AS product_category, brand AS product_brand, price AS product_price
FROM fact_sales
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_supplier USING (supplier_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_date ON date_id = sale_date_id
