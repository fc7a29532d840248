WITH RECURSIVE contacts AS (
    SELECT supplier_id AS id, kind, nullif(translate(
            regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS value
    FROM (UNPIVOT dim_supplier ON email, phone INTO NAME kind VALUE text)
), links AS (
    SELECT one.id AS a, other.id AS b FROM contacts one JOIN contacts other USING (kind, value)
), reached(id, other) AS (
    SELECT supplier_id, supplier_id FROM dim_supplier
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
)
SELECT id AS supplier_id, min(other) AS cluster_id, count(*) AS cluster_size,
    first(supplier_name ORDER BY other DESC) AS current_name
FROM reached JOIN dim_supplier ON dim_supplier.supplier_id = other
GROUP BY id
