WITH loaded AS (
    SELECT source_file, source_row_id,
        lag(source_row_id, 1, 0) OVER (PARTITION BY source_file ORDER BY source_row_id) AS previous
    FROM fact_sales
    WHERE source_file IS NOT NULL AND source_row_id > 0
)
SELECT source_file, previous + 1 AS first_missing, source_row_id - 1 AS last_missing,
    source_row_id - previous - 1 AS missing_rows
FROM loaded
WHERE source_row_id - previous > 1
