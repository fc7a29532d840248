WITH ranges AS (
    SELECT supplier_id, supplier_name, country,
        count(product_id) AS products, avg(price) AS average_price
    FROM dim_supplier LEFT JOIN dim_product USING (supplier_id)
    GROUP BY ALL
), best AS (
    SELECT supplier_id, product_id AS top_product_id
    FROM fact_sales
    WHERE product_id IS NOT NULL
    GROUP BY supplier_id, product_id
    QUALIFY row_number() OVER (
        PARTITION BY supplier_id ORDER BY coalesce(sum(sale_total_price), 0) DESC, product_id) = 1
)
SELECT ranges.*, count(fact_id) AS facts,
    coalesce(sum(sale_quantity), 0)::BIGINT AS units,
    coalesce(sum(sale_total_price), 0)::DECIMAL(22, 2) AS revenue,
    top_product_id
FROM ranges LEFT JOIN best USING (supplier_id) LEFT JOIN fact_sales USING (supplier_id)
GROUP BY ALL
