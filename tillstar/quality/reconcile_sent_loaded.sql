-- uses: decode_messages AS incoming, judged
WITH classed AS (
    SELECT _source_file AS source_file,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN _event_id IN (SELECT event_id FROM fact_sales) THEN 'already_loaded'
             WHEN msg_offset > min(msg_offset) OVER (PARTITION BY _event_id, reason) THEN 'repeated'
             ELSE 'inserted' END AS class
    FROM judged
    UNION ALL
    SELECT source_file, 'stored' FROM fact_sales
)
SELECT source_file,
    count(*) FILTER (class != 'stored') AS messages,
    count(*) FILTER (class = 'rejected') AS rejected,
    count(*) FILTER (class = 'already_loaded') AS already_loaded,
    count(*) FILTER (class = 'repeated') AS repeated,
    count(*) FILTER (class = 'inserted') AS inserted,
    count(*) FILTER (class = 'stored') AS facts_before,
    facts_before + inserted AS facts_after
FROM classed
GROUP BY source_file
