-- Stored aggregate rows against a fresh computation of the same days.
WITH days AS (SELECT DISTINCT sale_date FROM wh_daily_sales),
fresh AS (
  SELECT t.full_date AS sale_date, p.category, l.region, count(*)::BIGINT AS orders,
         sum(f.final_amount)::DECIMAL(20,2) AS revenue, true AS present
  FROM wh_orders f
  JOIN wh_calendar t ON f.time_id = t.time_id
  JOIN wh_products p ON f.product_id = p.product_id
  JOIN wh_locations l ON f.location_id = l.location_id
  WHERE t.full_date IN (SELECT sale_date FROM days)
  GROUP BY t.full_date, p.category, l.region),
stored AS (SELECT sale_date, category, region, total_orders, total_revenue, true AS present FROM wh_daily_sales)
SELECT CASE WHEN s.present THEN s.sale_date ELSE a.sale_date END AS sale_date,
       CASE WHEN s.present THEN s.category ELSE a.category END AS category,
       CASE WHEN s.present THEN s.region ELSE a.region END AS region,
       s.total_orders AS stored_orders, a.orders AS actual_orders,
       s.total_revenue AS stored_revenue, a.revenue AS actual_revenue,
       CASE WHEN s.present IS NULL THEN 'missing' WHEN a.present IS NULL THEN 'extra'
            WHEN s.total_orders IS NOT DISTINCT FROM a.orders AND s.total_revenue IS NOT DISTINCT FROM a.revenue THEN 'match'
            ELSE 'differs' END AS status
FROM stored s FULL OUTER JOIN fresh a
  ON s.sale_date IS NOT DISTINCT FROM a.sale_date AND s.category IS NOT DISTINCT FROM a.category
 AND s.region IS NOT DISTINCT FROM a.region
