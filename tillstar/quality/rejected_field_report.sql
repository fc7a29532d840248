-- uses: decode_messages AS incoming, judged
WITH texts AS (
    FROM (SELECT * EXCLUDE (decoded) FROM incoming WHERE decoded)
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (msg_offset))))
), converted AS (
    FROM (SELECT msg_offset, COLUMNS(* EXCLUDE (msg_offset))::VARCHAR FROM judged)
    UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE (msg_offset))))
), faults AS (
    SELECT field, text, count(*) AS copies, min(msg_offset) AS first_offset,
        CASE WHEN field IN ('_event_id', 'customer_email', 'seller_email') THEN 'missing_key'
             WHEN field = 'sale_date' AND coalesce(text, '') = '' THEN 'missing_key'
             WHEN ends_with(field, '_date') THEN if(text != '', 'bad_date', NULL)
             WHEN text IS NOT NULL THEN 'bad_number'
        END AS reason
    FROM texts ANTI JOIN converted USING (msg_offset, field)
    GROUP BY field, text
)
SELECT reason, field, sum(copies)::BIGINT AS messages, count(text) AS distinct_texts,
    first(text ORDER BY copies DESC, text NULLS FIRST) AS example,
    min(first_offset) AS first_offset
FROM faults
WHERE reason IS NOT NULL
GROUP BY reason, field
