-- uses: decode_messages AS incoming, accepted
WITH halt AS (
    SELECT min(msg_offset) AS halt_offset, arg_min(reason, msg_offset) AS halt_reason
    FROM judged WHERE reason IS NOT NULL
), counts AS (
    SELECT count(*) AS messages_loaded,
        count(DISTINCT customer_email) AS dim_customer,
        count(DISTINCT seller_email) AS dim_seller,
        count(DISTINCT store_key) AS dim_store,
        count(DISTINCT supplier_key) AS dim_supplier,
        count(DISTINCT product_ref) AS dim_product,
        count(DISTINCT sale_date) AS dim_date,
        count(DISTINCT _event_id) AS fact_sales
    FROM accepted
    WHERE coalesce(msg_offset < (SELECT halt_offset FROM halt), true)
)
SELECT table_name, row_count, messages_loaded,
    (SELECT halt_offset FROM halt) AS halt_offset, (SELECT halt_reason FROM halt) AS halt_reason
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE messages_loaded) INTO NAME table_name VALUE row_count)
