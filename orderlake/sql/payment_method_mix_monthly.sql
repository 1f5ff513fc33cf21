-- Per month and payment method: orders, revenue and share of the month's orders.
WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, payment_method, count(*)::BIGINT AS orders,
         sum(final_amount)::DECIMAL(20,2) AS revenue
  FROM wh_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, payment_method, orders, revenue, orders::DOUBLE / sum(orders) OVER (PARTITION BY month) AS share FROM m
