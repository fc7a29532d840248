-- uses: decode_messages AS incoming, accepted
WITH keyed(dimension, hash_key, pieces, msg_offset) AS (
    SELECT 'store', store_key, store_pieces, msg_offset FROM accepted
    UNION ALL
    SELECT 'supplier', supplier_key, supplier_pieces, msg_offset FROM accepted
    UNION ALL
    SELECT 'product', product_ref, article_pieces || [supplier_key], msg_offset FROM accepted
), compared AS (
    SELECT *, first(pieces) OVER (PARTITION BY dimension, hash_key ORDER BY msg_offset) AS earliest
    FROM keyed
)
SELECT dimension, hash_key, count(DISTINCT pieces) AS variants, count(*) AS messages,
    array_to_string(first(earliest), '|') AS joined_text,
    min(msg_offset) FILTER (pieces != earliest) AS first_conflict_offset
FROM compared
GROUP BY dimension, hash_key
HAVING variants > 1
