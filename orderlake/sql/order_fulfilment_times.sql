-- Shipping and delivery times derived from order time, status and transit days.
SELECT order_id,
       CASE WHEN order_status IS DISTINCT FROM 'PLACED' THEN ordered_at + INTERVAL 1 DAY END AS shipped_at,
       CASE WHEN order_status = 'DELIVERED' THEN ordered_at + INTERVAL 1 DAY + to_days(delivery_days) END AS delivered_at
FROM wh_orders
