-- The accepted rows of `incoming` with their hash keys and the pieces that those are made of.
-- uses: judged
WITH pieces AS (
    SELECT *,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS padding,
        [regexp_replace(coalesce(text, ''), padding, '', 'g') FOR text IN [
            store_name, store_email, store_phone, store_city, store_country, store_location,
            store_state
        ]] AS store_pieces,
        [regexp_replace(coalesce(text, ''), padding, '', 'g') FOR text IN [
            supplier_name, supplier_email, supplier_phone, supplier_city
        ]] AS supplier_pieces,
        [regexp_replace(coalesce(text, ''), padding, '', 'g') FOR text IN [
            product_name, product_category, product_brand, product_color, product_size,
            product_material
        ]] AS article_pieces
    FROM judged
    WHERE reason IS NULL
)
SELECT *,
    md5(array_to_string(store_pieces, '|')) AS store_key,
    md5(array_to_string(supplier_pieces, '|')) AS supplier_key,
    array_to_string(article_pieces, '|') AS article,
    md5(article || '|' || supplier_key) AS product_ref
FROM pieces
