-- Per customer: orders, revenue, profit, first and last order time, mean days between orders.
SELECT customer_id, count(*)::BIGINT AS orders, sum(final_amount)::DECIMAL(20,2) AS revenue,
       sum(profit)::DECIMAL(20,2) AS profit, min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       CASE WHEN count(ordered_at) >= 2
            THEN (epoch_us(max(ordered_at)) - epoch_us(min(ordered_at)))::DOUBLE / 86400000000.0 / (count(ordered_at) - 1) END
            AS avg_days_between
FROM wh_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
