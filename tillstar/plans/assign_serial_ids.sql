-- uses: decode_messages AS incoming, accepted
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY msg_offset) AS number FROM accepted
), keys AS (
    SELECT number, msg_offset,
        customer_email AS dim_customer,
        seller_email AS dim_seller,
        store_key AS dim_store,
        supplier_key AS dim_supplier,
        md5(article || '|' || min(number) OVER (PARTITION BY supplier_key)) AS dim_product,
        sale_date::VARCHAR AS dim_date,
        _event_id AS fact_sales
    FROM numbered
)
SELECT table_name, natural_key, min(number) AS serial_id, min(msg_offset) AS first_offset,
    row_number() OVER (PARTITION BY table_name ORDER BY min(number)) AS dense_id
FROM (
    UNPIVOT keys ON COLUMNS(* EXCLUDE (number, msg_offset)) INTO NAME table_name VALUE natural_key
)
GROUP BY table_name, natural_key
