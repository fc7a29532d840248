WITH products AS (
    SELECT product_id, category, rating, reviews, coalesce(sum(sale_quantity), 0) AS units
    FROM dim_product LEFT JOIN fact_sales USING (product_id)
    WHERE rating IS NOT NULL
    GROUP BY ALL
)
SELECT category, count(*) AS products, avg(rating) AS average_rating,
    sum(rating::DOUBLE * reviews) FILTER (reviews > 0) / sum(reviews) FILTER (reviews > 0)
        AS weighted_rating,
    CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT units) > 1
         THEN corr(rating, units) END AS correlation
FROM products
GROUP BY category
