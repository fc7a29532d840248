-- uses: message_members
SELECT
    msg_offset,
    coalesce(decoded, false) AS decoded,
    f['_event_id'] AS _event_id,
    f['_source_file'] AS _source_file,
    f['id'] AS id,
    f['customer_email'] AS customer_email,
    f['customer_first_name'] AS customer_first_name,
    f['customer_last_name'] AS customer_last_name,
    f['customer_age'] AS customer_age,
    f['customer_country'] AS customer_country,
    f['customer_postal_code'] AS customer_postal_code,
    f['customer_pet_type'] AS customer_pet_type,
    f['customer_pet_name'] AS customer_pet_name,
    f['customer_pet_breed'] AS customer_pet_breed,
    f['pet_category'] AS pet_category,
    f['seller_email'] AS seller_email,
    f['seller_first_name'] AS seller_first_name,
    f['seller_last_name'] AS seller_last_name,
    f['seller_country'] AS seller_country,
    f['seller_postal_code'] AS seller_postal_code,
    f['store_name'] AS store_name,
    f['store_location'] AS store_location,
    f['store_city'] AS store_city,
    f['store_state'] AS store_state,
    f['store_country'] AS store_country,
    f['store_phone'] AS store_phone,
    f['store_email'] AS store_email,
    f['supplier_name'] AS supplier_name,
    f['supplier_contact'] AS supplier_contact,
    f['supplier_email'] AS supplier_email,
    f['supplier_phone'] AS supplier_phone,
    f['supplier_address'] AS supplier_address,
    f['supplier_city'] AS supplier_city,
    f['supplier_country'] AS supplier_country,
    f['product_name'] AS product_name,
    f['product_category'] AS product_category,
    f['product_price'] AS product_price,
    f['product_quantity'] AS product_quantity,
    f['product_weight'] AS product_weight,
    f['product_color'] AS product_color,
    f['product_size'] AS product_size,
    f['product_brand'] AS product_brand,
    f['product_material'] AS product_material,
    f['product_description'] AS product_description,
    f['product_rating'] AS product_rating,
    f['product_reviews'] AS product_reviews,
    f['product_release_date'] AS product_release_date,
    f['product_expiry_date'] AS product_expiry_date,
    f['sale_date'] AS sale_date,
    f['sale_quantity'] AS sale_quantity,
    f['sale_total_price'] AS sale_total_price
FROM topic_messages LEFT JOIN (
    SELECT msg_offset, true AS decoded,
        map_from_entries(list((key_name, value)) FILTER (key_name IS NOT NULL)) AS f
    FROM message_members GROUP BY msg_offset
) USING (msg_offset)
