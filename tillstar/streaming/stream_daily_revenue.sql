-- uses: decode_messages AS incoming, accepted
SELECT sale_date, article_pieces[2] AS category, count(*) AS events,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue
FROM (FROM accepted QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY _event_id))
GROUP BY ALL
