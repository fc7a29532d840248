-- uses: decode_messages AS incoming, accepted
WITH line AS (
    SELECT customer_email, msg_offset,
        customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
        customer_country AS country, customer_postal_code AS postal_code,
        customer_pet_type AS pet_type, customer_pet_name AS pet_name,
        customer_pet_breed AS pet_breed, pet_category,
        (first_name, last_name, age, country, postal_code, pet_type, pet_name, pet_breed,
            pet_category) AS state
    FROM accepted
), starts AS (
    SELECT *, row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY customer_email) AS total
    FROM line
    WINDOW in_order AS (PARTITION BY customer_email ORDER BY msg_offset)
    QUALIFY lag(state) OVER in_order IS DISTINCT FROM state
)
SELECT customer_email,
    row_number() OVER in_order AS version_no,
    msg_offset AS from_offset,
    lead(msg_offset) OVER in_order AS to_offset,
    lead(place, 1, total + 1) OVER in_order - place AS messages,
    first_name, last_name, age, country, postal_code, pet_type, pet_name, pet_breed, pet_category
FROM starts
WINDOW in_order AS (PARTITION BY customer_email ORDER BY msg_offset)
