-- uses: decode_messages AS incoming, accepted
WITH line AS (
    SELECT customer_email, msg_offset,
        customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
        customer_country AS country, customer_postal_code AS postal_code,
        customer_pet_type AS pet_type, customer_pet_name AS pet_name,
        customer_pet_breed AS pet_breed, pet_category
    FROM accepted
    UNION ALL BY NAME
    SELECT * EXCLUDE (customer_id, created_at) FROM dim_customer
), texts AS (
    SELECT customer_email, msg_offset AS value_offset,
        lead(msg_offset) OVER (PARTITION BY customer_email ORDER BY msg_offset NULLS FIRST)
            AS erased_offset,
        COLUMNS(* EXCLUDE (customer_email, msg_offset))::VARCHAR
    FROM line
)
SELECT customer_email, attribute, lost_value, value_offset, erased_offset
FROM (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (customer_email, value_offset, erased_offset))
    INTO NAME attribute VALUE lost_value
)
QUALIFY erased_offset IS NOT NULL AND row_number() OVER (
    PARTITION BY customer_email, attribute ORDER BY value_offset DESC NULLS LAST) = 1
