-- uses: decode_messages AS incoming, accepted
SELECT later.msg_offset, _event_id AS event_id, winner.msg_offset AS winner_offset,
    concat_ws(',',
        if(later.customer_email IS DISTINCT FROM winner.customer_email, 'customer_email', NULL),
        if(later.product_ref IS DISTINCT FROM winner.product_ref, 'product_ref', NULL),
        if(later.sale_date IS DISTINCT FROM winner.sale_date, 'sale_date', NULL),
        if(later.sale_quantity IS DISTINCT FROM winner.sale_quantity, 'sale_quantity', NULL),
        if(later.sale_total_price IS DISTINCT FROM winner.sale_total_price,
            'sale_total_price', NULL)
    ) AS differing,
    winner.sale_total_price AS kept_total,
    later.sale_total_price AS dropped_total
FROM accepted later
JOIN (
    FROM accepted QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY _event_id)
) winner USING (_event_id)
WHERE differing != ''
