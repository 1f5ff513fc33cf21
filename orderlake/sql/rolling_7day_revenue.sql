-- Daily revenue with the trailing seven-calendar-day sum.
WITH d AS (
  SELECT order_date AS day, count(*)::BIGINT AS orders, sum(final_amount) AS revenue
  FROM wh_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a.day, a.orders, a.revenue::DECIMAL(20,2) AS revenue, sum(b.revenue)::DECIMAL(20,2) AS revenue_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.orders, a.revenue
