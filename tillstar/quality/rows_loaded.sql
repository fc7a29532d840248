SELECT source_file, count(*) AS rows_loaded FROM fact_sales GROUP BY ALL ORDER BY ALL NULLS LAST
