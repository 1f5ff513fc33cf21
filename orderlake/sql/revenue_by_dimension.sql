-- Revenue and profit by order country, by brand and by category.
WITH e AS (
  SELECT f.final_amount, f.profit, l.country, p.brand, p.category
  FROM wh_orders f
  LEFT JOIN wh_locations l ON f.location_id = l.location_id
  LEFT JOIN wh_products p ON f.product_id = p.product_id)
SELECT 'country' AS dimension, country AS value, count(*)::BIGINT AS total_orders,
       sum(final_amount)::DECIMAL(20,2) AS total_revenue, sum(profit)::DECIMAL(20,2) AS total_profit FROM e GROUP BY country
UNION ALL
SELECT 'brand', brand, count(*)::BIGINT, sum(final_amount)::DECIMAL(20,2), sum(profit)::DECIMAL(20,2) FROM e GROUP BY brand
UNION ALL
SELECT 'category', category, count(*)::BIGINT, sum(final_amount)::DECIMAL(20,2), sum(profit)::DECIMAL(20,2) FROM e GROUP BY category
