WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM wh_orders
    WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM wh_products)
), buyers AS (
    SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, customers,
       customers::DOUBLE * (SELECT count(DISTINCT customer_id) FROM bought) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
