-- uses: decode_messages AS incoming, accepted
WITH sales AS (
    SELECT customer_email AS customer, seller_email AS seller, store_key AS store,
        supplier_key AS supplier, product_ref AS product, sale_date::VARCHAR AS date,
        sale_total_price, msg_offset = min(msg_offset) OVER (PARTITION BY _event_id) AS is_fact
    FROM accepted
)
SELECT dimension, member, count(*) FILTER (is_fact) AS facts,
    coalesce(sum(sale_total_price) FILTER (is_fact), 0)::DECIMAL(22, 2) AS revenue
FROM (
    UNPIVOT sales ON customer, seller, store, supplier, product, date
    INTO NAME dimension VALUE member
)
GROUP BY ALL
