WITH contents AS (
    SELECT DISTINCT [customer_id, store_id, sale_date_id] AS basket, product_id
    FROM fact_sales
    WHERE list_count([customer_id, store_id, sale_date_id, product_id]) = 4
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b, together / baskets_a AS confidence,
    count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING together >= 3
