-- KPIs and mean promised delivery days per region.
SELECT l.region, count(*)::BIGINT AS total_orders,
       sum(f.final_amount)::DECIMAL(20,2) AS total_revenue,
       sum(f.profit)::DECIMAL(20,2) AS total_profit,
       CAST(sign(sum(f.final_amount)) * ((2 * abs(CAST(sum(f.final_amount) * 100 AS HUGEINT)) + count(f.final_amount))
            // (2 * count(f.final_amount))) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       count(*) FILTER (WHERE f.order_status = 'CANCELLED')::BIGINT AS cancelled,
       count(*) FILTER (WHERE f.is_returned)::BIGINT AS returned,
       avg(f.delivery_days)::DOUBLE AS avg_delivery_days
FROM wh_orders f JOIN wh_locations l ON f.location_id = l.location_id
GROUP BY l.region
