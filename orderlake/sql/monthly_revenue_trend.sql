-- Monthly revenue with the previous calendar month's revenue and growth.
WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders,
         sum(final_amount)::DECIMAL(20,2) AS revenue
  FROM wh_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT m.month, m.orders, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
