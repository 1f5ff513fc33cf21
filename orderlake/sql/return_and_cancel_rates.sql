-- Returns and cancellations per category and brand.
SELECT p.category, p.brand, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE f.is_returned)::BIGINT AS returned,
       count(*) FILTER (WHERE f.order_status = 'CANCELLED')::BIGINT AS cancelled,
       (count(*) FILTER (WHERE f.is_returned))::DOUBLE / count(*) AS return_rate,
       (count(*) FILTER (WHERE f.order_status = 'CANCELLED'))::DOUBLE / count(*) AS cancel_rate
FROM wh_orders f JOIN wh_products p ON f.product_id = p.product_id
GROUP BY p.category, p.brand
