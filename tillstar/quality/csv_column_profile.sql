-- uses: scan_csv_files
WITH counted AS (
    SELECT field, value, count(*) AS copies
    FROM scan_csv_files
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (seq, source_file, row_no))))
    GROUP BY ALL
)
SELECT field,
    sum(copies)::BIGINT AS records,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS nulls,
    count(value) AS distinct_values,
    min(length(value))::INTEGER AS min_length,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY field
