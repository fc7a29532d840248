-- uses: decode_messages AS incoming, judged
SELECT date_trunc('hour', published_at) AS window_start, count(*) AS messages,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND published_at::DATE - sale_date > 7) AS late_sales,
    (max(published_at::DATE - sale_date) FILTER (reason IS NULL))::INTEGER AS max_delay_days
FROM topic_messages JOIN judged USING (msg_offset)
GROUP BY ALL
