-- uses: decode_messages
WITH keys(table_name, names, texts) AS (
    SELECT 'dim_customer', ['customer_id', 'customer_email'],
        [customer_id::VARCHAR, customer_email::VARCHAR] FROM dim_customer
    UNION ALL
    SELECT 'dim_seller', ['seller_id', 'seller_email'],
        [seller_id::VARCHAR, seller_email::VARCHAR] FROM dim_seller
    UNION ALL
    SELECT 'dim_store', ['store_id', 'store_key'],
        [store_id::VARCHAR, store_key::VARCHAR] FROM dim_store
    UNION ALL
    SELECT 'dim_supplier', ['supplier_id', 'supplier_key'],
        [supplier_id::VARCHAR, supplier_key::VARCHAR] FROM dim_supplier
    UNION ALL
    SELECT 'dim_product', ['product_id', 'product_key'],
        [product_id::VARCHAR, product_key::VARCHAR] FROM dim_product
    UNION ALL
    SELECT 'dim_date', ['date_id', 'full_date'],
        [date_id::VARCHAR, full_date::VARCHAR] FROM dim_date
    UNION ALL
    SELECT 'fact_sales', ['fact_id', 'event_id'],
        [fact_id::VARCHAR, event_id::VARCHAR] FROM fact_sales
    UNION ALL
    SELECT 'topic_messages', ['_event_id', 'customer_email', 'seller_email', 'sale_date'],
        [_event_id, customer_email, seller_email, sale_date] FROM decode_messages WHERE decoded
), counted AS (
    SELECT *, count(*) AS copies
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(texts) AS value FROM keys)
    GROUP BY ALL
)
SELECT table_name, column_name,
    sum(copies)::BIGINT AS rows_checked,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    count(value) FILTER (copies > 1) AS repeated_values,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS max_copies,
    null_rows = 0 AND repeated_values = 0 AS passed
FROM counted
GROUP BY table_name, column_name
