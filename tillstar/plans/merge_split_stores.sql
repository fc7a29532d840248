WITH RECURSIVE contacts AS (
    SELECT store_id AS id, kind, nullif(translate(
            regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS value
    FROM (UNPIVOT dim_store ON email, phone INTO NAME kind VALUE text)
), links AS (
    SELECT one.id AS a, other.id AS b FROM contacts one JOIN contacts other USING (kind, value)
), reached(id, other) AS (
    SELECT store_id, store_id FROM dim_store
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
), survivors AS (
    SELECT id, min(other) AS survivor FROM reached GROUP BY id
)
SELECT survivor AS store_id, count(DISTINCT id) AS members, count(fact_id) AS facts,
    count(fact_id) FILTER (id != survivor) AS moved_facts,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
FROM survivors LEFT JOIN fact_sales ON fact_sales.store_id = id
GROUP BY survivor
