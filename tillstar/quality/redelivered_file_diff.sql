-- uses: csv_messages AS incoming, accepted
WITH sent AS (
    SELECT source_file, _event_id AS event_id, row_no,
        sale_quantity AS new_quantity, sale_total_price AS new_total
    FROM accepted
    WHERE source_file IN (SELECT source_file FROM fact_sales)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY source_file, _event_id)
), stored AS (
    SELECT source_file, event_id, fact_id,
        sale_quantity AS old_quantity, sale_total_price AS old_total
    FROM fact_sales
    WHERE source_file IN (SELECT file_name FROM sales_files)
)
SELECT source_file, event_id,
    CASE WHEN fact_id IS NULL THEN 'added' WHEN row_no IS NULL THEN 'withdrawn'
         ELSE 'corrected' END AS difference,
    old_quantity, new_quantity, old_total, new_total
FROM stored FULL JOIN sent USING (source_file, event_id)
WHERE difference != 'corrected'
    OR old_quantity IS DISTINCT FROM new_quantity OR old_total IS DISTINCT FROM new_total
