-- uses: decode_messages AS incoming, accepted
SELECT _event_id AS event_id, msg_offset, _source_file AS source_file, id AS source_row_id,
    sale_date, sale_quantity, sale_total_price, count(*) OVER same_event AS copies
FROM accepted
WHERE _event_id NOT IN (SELECT event_id FROM fact_sales)
WINDOW same_event AS (PARTITION BY _event_id)
QUALIFY msg_offset = min(msg_offset) OVER same_event
