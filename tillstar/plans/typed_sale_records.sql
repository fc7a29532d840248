-- uses: decode_messages AS incoming, accepted
SELECT msg_offset, _event_id AS event_id, id AS source_row_id, customer_age,
    product_price, product_quantity, product_weight, product_rating, product_reviews,
    product_release_date, product_expiry_date, sale_date, sale_quantity, sale_total_price
FROM accepted
