-- uses: decode_messages
WITH expected AS (
    SELECT msg_offset, key_name, true AS known
    FROM (FROM decode_messages WHERE decoded)
    UNPIVOT INCLUDE NULLS (text FOR key_name IN (COLUMNS(* EXCLUDE (msg_offset, decoded))))
)
SELECT key_name, coalesce(json_type, 'absent') AS json_type, known IS TRUE AS known,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM message_members FULL JOIN expected USING (msg_offset, key_name)
WHERE key_name IS NOT NULL
GROUP BY ALL
