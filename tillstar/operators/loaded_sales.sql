-- The facts that `incoming` leaves in an empty star, with their members' final values.
-- uses: accepted
SELECT _event_id AS event_id, _source_file AS source_file, id AS source_row_id,
    sale_quantity, sale_total_price,
    customer_email, first(customer_age) OVER customer AS customer_age,
    seller_email, first(seller_postal_code) OVER seller AS seller_postal_code,
    store_key, first(store_name) OVER store AS store_name,
    supplier_key, first(supplier_contact) OVER supplier AS supplier_contact,
    first(product_name) OVER product AS product_name,
    first(product_price) OVER product AS product_price,
    sale_date
FROM accepted
WINDOW customer AS (PARTITION BY customer_email ORDER BY msg_offset DESC),
    seller AS (PARTITION BY seller_email ORDER BY msg_offset DESC),
    store AS (PARTITION BY store_key ORDER BY msg_offset DESC),
    supplier AS (PARTITION BY supplier_key ORDER BY msg_offset DESC),
    product AS (PARTITION BY product_ref ORDER BY msg_offset DESC)
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY _event_id)
