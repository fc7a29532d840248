-- uses: decode_messages AS incoming, judged
SELECT msg_offset, reason IS NULL AS accepted, reason FROM judged
