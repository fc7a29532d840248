-- uses: decode_messages AS incoming, accepted
WITH line AS (
    SELECT *, lag(customer_country IGNORE NULLS) OVER (
        PARTITION BY customer_email ORDER BY msg_offset) AS country_before
    FROM accepted
)
SELECT customer_email, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last(customer_country ORDER BY msg_offset) AS country,
    last(customer_postal_code ORDER BY msg_offset) AS postal_code,
    max(sale_date) AS latest_sale_date,
    count(*) FILTER (customer_country != country_before) AS moves
FROM line
GROUP BY customer_email
