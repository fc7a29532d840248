-- uses: csv_messages
SELECT source_file,
    count(*) AS messages,
    count(DISTINCT _event_id) AS events,
    count(*) - count(id) AS null_ids,
    sum(nulls)::BIGINT AS null_values,
    arg_min(_event_id, row_no) AS first_event_id,
    arg_max(_event_id, row_no) AS last_event_id
FROM csv_messages
JOIN (
    SELECT source_file, row_no, count(*) - count(value) AS nulls FROM csv_cells GROUP BY ALL
) USING (source_file, row_no)
GROUP BY source_file
