-- Daily sales per (date, category, region) over facts that match all three dimensions.
SELECT t.full_date AS sale_date, p.category, l.region,
       count(*)::BIGINT AS total_orders,
       sum(f.final_amount)::DECIMAL(20,2) AS total_revenue,
       sum(f.profit)::DECIMAL(20,2) AS total_profit,
       CAST(sign(sum(f.final_amount)) * ((2 * abs(CAST(sum(f.final_amount) * 100 AS HUGEINT)) + count(f.final_amount))
            // (2 * count(f.final_amount))) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       count(*) FILTER (WHERE f.order_status = 'CANCELLED')::BIGINT AS cancelled_orders,
       count(*) FILTER (WHERE f.is_returned)::BIGINT AS returned_orders
FROM wh_orders f
JOIN wh_calendar t ON f.time_id = t.time_id
JOIN wh_products p ON f.product_id = p.product_id
JOIN wh_locations l ON f.location_id = l.location_id
GROUP BY t.full_date, p.category, l.region
