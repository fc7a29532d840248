-- uses: decode_messages AS incoming, accepted
SELECT msg_offset, store_key, supplier_key,
    md5(article || '|' || supplier_id) AS product_key, product_ref
FROM accepted LEFT JOIN dim_supplier USING (supplier_key)
