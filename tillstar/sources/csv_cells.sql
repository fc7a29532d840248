-- The cleaned cell of every record under every distinct name in its file's header.
-- uses: sales_files
WITH split AS (
    SELECT file_name AS source_file, [
        regexp_replace(text, '\r$', '')
        FOR text IN regexp_extract_all(ltrim(content, chr(65279)), '(?:[^"\n]|"[^"]*")+')
        IF text != chr(13)
    ] AS texts
    FROM sales_files
), records AS (
    SELECT source_file, row_no, [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS cells
    FROM (
        SELECT source_file, unnest(texts) AS text, generate_subscripts(texts, 1) - 1 AS row_no
        FROM split
    )
), names AS (
    SELECT source_file, cells AS header, unnest(list_distinct(cells)) AS name
    FROM records WHERE row_no = 0
)
SELECT source_file, row_no, name, cells[list_position(header, name)] AS cell,
    CASE WHEN cell NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN cell END AS value
FROM records JOIN names USING (source_file)
WHERE row_no > 0
