-- uses: decode_messages
WITH sent AS (
    SELECT _source_file AS source_file, msg_offset, published_at,
        published_at - lag(published_at)
            OVER (PARTITION BY _source_file ORDER BY published_at) AS pause
    FROM topic_messages JOIN decode_messages USING (msg_offset)
    WHERE _source_file IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES)
        OVER (PARTITION BY source_file ORDER BY published_at) AS run
    FROM sent
)
SELECT source_file, min(published_at) AS run_start, max(published_at) AS run_end,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM numbered
GROUP BY source_file, run
