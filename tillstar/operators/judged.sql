-- The rows of `incoming` with typed numbers and dates, and the reason to reject each, if any.
WITH converted AS (
    SELECT *,
        [sale_date, product_release_date, product_expiry_date] AS date_texts,
        [
            CASE WHEN regexp_full_match(text, '\d\d?/[ \d]?\d/\d{4}') AND text NOT LIKE '%/0000'
                 THEN try_strptime(replace(text, ' ', ''), '%m/%d/%Y')::DATE END
            FOR text IN date_texts
        ] AS dates,
        [
            id, customer_age, product_quantity, product_reviews, sale_quantity,
            product_price, product_weight, sale_total_price, product_rating
        ] AS number_texts,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(trim(text) AS DECIMAL(38, 15)) END
            FOR text IN number_texts
        ] AS numbers
    FROM incoming
), typed AS (
    SELECT * REPLACE (
        dates[1] AS sale_date,
        dates[2] AS product_release_date,
        dates[3] AS product_expiry_date,
        try_cast(round(numbers[1]) AS BIGINT) AS id,
        try_cast(round(numbers[2]) AS INTEGER) AS customer_age,
        try_cast(round(numbers[3]) AS INTEGER) AS product_quantity,
        try_cast(round(numbers[4]) AS INTEGER) AS product_reviews,
        try_cast(round(numbers[5]) AS INTEGER) AS sale_quantity,
        try_cast(round(numbers[6], 2) AS DECIMAL(12, 2)) AS product_price,
        try_cast(round(numbers[7], 2) AS DECIMAL(12, 2)) AS product_weight,
        try_cast(round(numbers[8], 2) AS DECIMAL(12, 2)) AS sale_total_price,
        try_cast(round(numbers[9], 2) AS DECIMAL(4, 2)) AS product_rating
    )
    FROM converted
)
SELECT * EXCLUDE (date_texts, dates, number_texts, numbers),
    CASE WHEN NOT decoded THEN 'bad_json'
         WHEN list_count([_event_id, customer_email, seller_email, nullif(date_texts[1], '')]) < 4
             THEN 'missing_key'
         WHEN list_count(dates) < len([text FOR text IN date_texts IF text != '']) THEN 'bad_date'
         WHEN list_count([
                 id, customer_age, product_quantity, product_reviews, sale_quantity,
                 product_price, product_weight, sale_total_price, product_rating
             ]) < list_count(number_texts) THEN 'bad_number'
    END AS reason
FROM typed
