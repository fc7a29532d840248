-- Every top-level key of every message that is one JSON object, by its last value.
WITH objects AS (
    SELECT msg_offset, payload
    FROM topic_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), tagged AS MATERIALIZED (
    -- Strings and numbers both become "string#number", which keeps the spelling of numbers.
    SELECT msg_offset,
        regexp_replace(payload, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1#\2"', 'g') AS json
    FROM objects
), members AS (
    SELECT msg_offset, member.key[:-2] AS key_name, member.type, member.value ->> '$' AS text,
        regexp_extract(text, '[^#]*$') AS number
    FROM tagged, json_each(tagged.json) member
    QUALIFY row_number() OVER (PARTITION BY msg_offset, member.key ORDER BY member.id DESC) = 1
)
SELECT msg_offset, key_name,
    CASE WHEN type != 'VARCHAR' THEN text WHEN number = '' THEN text[:-2] ELSE number END AS value,
    CASE WHEN type != 'VARCHAR' THEN lower(type)
         WHEN number = '' THEN 'string'
         WHEN regexp_full_match(number, '-?[0-9]+') THEN 'integer'
         ELSE 'float' END AS json_type
FROM objects LEFT JOIN members USING (msg_offset)
