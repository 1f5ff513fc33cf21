-- Revenue per (category, brand) with a 16-place half-up average.
SELECT p.category, p.brand,
       count(*)::BIGINT AS total_orders,
       sum(f.final_amount)::DECIMAL(20,2) AS total_revenue,
       sum(f.profit)::DECIMAL(20,2) AS total_profit,
       CAST(CASE WHEN sum(f.final_amount) < 0 THEN '-' ELSE '' END
            || CAST(((2 * abs(CAST(sum(f.final_amount) * 100 AS HUGEINT)) * 100000000000000 + count(f.final_amount))
                     // (2 * count(f.final_amount))) // 10000000000000000 AS VARCHAR)
            || '.' || lpad(CAST(((2 * abs(CAST(sum(f.final_amount) * 100 AS HUGEINT)) * 100000000000000 + count(f.final_amount))
                     // (2 * count(f.final_amount))) % 10000000000000000 AS VARCHAR), 16, '0') AS DECIMAL(30,16)) AS avg_order_value,
       count(*) FILTER (WHERE f.order_status = 'CANCELLED')::BIGINT AS cancelled,
       count(*) FILTER (WHERE f.is_returned)::BIGINT AS returned
FROM wh_orders f JOIN wh_products p ON f.product_id = p.product_id
GROUP BY p.category, p.brand
