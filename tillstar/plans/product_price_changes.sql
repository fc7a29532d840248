-- uses: decode_messages AS incoming, accepted
SELECT msg_offset, product_ref,
    lag(msg_offset) OVER in_order AS previous_offset,
    lag(product_price) OVER in_order AS old_price,
    product_price AS new_price,
    (new_price - old_price)::DOUBLE / nullif(old_price, 0)::DOUBLE AS change_ratio
FROM accepted
WHERE product_price IS NOT NULL
WINDOW in_order AS (PARTITION BY product_ref ORDER BY msg_offset)
QUALIFY old_price != new_price
