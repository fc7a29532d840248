WITH hashed (table_name, id, stored_key, pieces) AS (
    SELECT 'dim_store', store_id, store_key,
        [store_name, email, phone, city, country, location, state]
    FROM dim_store
    UNION ALL
    SELECT 'dim_supplier', supplier_id, supplier_key, [supplier_name, email, phone, city]
    FROM dim_supplier
    UNION ALL
    SELECT 'dim_product', product_id, product_key,
        [product_name, category, brand, color, size, material, supplier_id::VARCHAR]
    FROM dim_product
), checks (table_name, rule, id, holds) AS (
    SELECT table_name, 'hash_key', id, stored_key = md5(array_to_string([
        regexp_replace(
            coalesce(piece, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ) FOR piece IN pieces
    ], '|'))
    FROM hashed
    UNION ALL
    SELECT 'dim_date', 'calendar', date_id,
        [day_num, month_num, year_num, quarter_num, day_of_week_num] IS NOT DISTINCT FROM
        [day(full_date), month(full_date), year(full_date), quarter(full_date), isodow(full_date)]
    FROM dim_date
    UNION ALL
    SELECT 'fact_sales', 'event_id', fact_id,
        event_id = source_file || ':' || coalesce(source_row_id::VARCHAR, 'None')
    FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'product_supplier', fact_id,
        fact_sales.supplier_id = dim_product.supplier_id
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
)
SELECT table_name, rule, count(holds) AS rows_checked, count(*) FILTER (NOT holds) AS violations,
    min(id) FILTER (NOT holds) AS first_violating_id
FROM checks
GROUP BY table_name, rule
