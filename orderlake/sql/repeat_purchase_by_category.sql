-- Buyers and repeat buyers per category.
WITH b AS (
  SELECT p.category, f.customer_id, count(*) AS n
  FROM wh_orders f JOIN wh_products p ON f.product_id = p.product_id
  WHERE f.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT category, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM b GROUP BY category
