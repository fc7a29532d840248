-- uses: dimension_hash_keys
SELECT msg_offset, _event_id AS event_id, product_id, price AS list_price,
    sale_quantity, sale_total_price, price::DECIMAL(22, 2) * sale_quantity AS expected_total
FROM accepted JOIN dimension_hash_keys USING (msg_offset) JOIN dim_product USING (product_key)
WHERE 4 * abs(sale_total_price - expected_total) > abs(expected_total)
