-- One-row health report over the whole fact.
SELECT count(*)::BIGINT AS total_orders,
       sum(final_amount)::DECIMAL(20,2) AS total_revenue,
       CAST(sign(sum(final_amount)) * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
            // (2 * count(final_amount))) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       count(*) FILTER (WHERE order_status = 'DELIVERED')::BIGINT AS delivered,
       count(*) FILTER (WHERE order_status = 'CANCELLED')::BIGINT AS cancelled,
       count(*) FILTER (WHERE is_returned)::BIGINT AS returned
FROM wh_orders
