-- Revenue by category over all history; average = half-up sum/count of non-null amounts.
SELECT p.category,
       count(*)::BIGINT AS total_orders,
       sum(f.final_amount)::DECIMAL(20,2) AS total_revenue,
       sum(f.profit)::DECIMAL(20,2) AS total_profit,
       CAST(sign(sum(f.final_amount)) * ((2 * abs(CAST(sum(f.final_amount) * 100 AS HUGEINT)) + count(f.final_amount))
            // (2 * count(f.final_amount))) * 0.01 AS DECIMAL(10,2)) AS avg_order_value
FROM wh_orders f JOIN wh_products p ON f.product_id = p.product_id
GROUP BY p.category
