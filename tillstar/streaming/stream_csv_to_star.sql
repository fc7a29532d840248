-- uses: csv_messages AS incoming, judged
SELECT source_file, count(*) AS messages_sent, count(reason) AS rejected,
    count(DISTINCT _event_id) FILTER (reason IS NULL) AS rows_loaded
FROM judged
GROUP BY source_file
