-- uses: scan_csv_files
SELECT coalesce(file_name, 'TOTAL') AS source_file, count(row_no) AS messages_sent
FROM sales_files LEFT JOIN scan_csv_files ON file_name = scan_csv_files.source_file
GROUP BY ROLLUP (file_name)
