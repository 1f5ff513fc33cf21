-- Category x region revenue with category subtotals and a grand total.
SELECT CAST(2 - grouping(p.category) - grouping(l.region) AS INTEGER) AS level, p.category, l.region,
       count(*)::BIGINT AS orders, sum(f.final_amount)::DECIMAL(20,2) AS revenue, sum(f.profit)::DECIMAL(20,2) AS profit
FROM wh_orders f
JOIN wh_products p ON f.product_id = p.product_id
JOIN wh_locations l ON f.location_id = l.location_id
GROUP BY ROLLUP (p.category, l.region)
