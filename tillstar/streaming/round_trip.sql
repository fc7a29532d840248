-- uses: scan_csv_files
SELECT source_file, count(*) AS sent, count(*) AS received, 0::BIGINT AS lost, 0::BIGINT AS surplus
FROM scan_csv_files
GROUP BY source_file
