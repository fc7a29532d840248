-- uses: decode_messages AS incoming, accepted
SELECT msg_offset, customer_id, seller_id, store_id, dim_supplier.supplier_id, product_id,
    date_id AS sale_date_id, fact_id,
    6 - list_count(
        [customer_id, seller_id, store_id, dim_supplier.supplier_id, product_id, date_id]
    )::INTEGER AS missing_members
FROM accepted
LEFT JOIN dim_customer USING (customer_email)
LEFT JOIN dim_seller USING (seller_email)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_supplier USING (supplier_key)
LEFT JOIN dim_product ON product_key = md5(article || '|' || dim_supplier.supplier_id)
LEFT JOIN dim_date ON full_date = sale_date
LEFT JOIN (SELECT event_id, fact_id FROM fact_sales) ON event_id = _event_id
