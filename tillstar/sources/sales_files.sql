-- The archived files that count as sales files.
SELECT *
FROM drop_files
WHERE starts_with(file_name, 'MOCK_DATA (') AND ends_with(file_name, '.csv')
