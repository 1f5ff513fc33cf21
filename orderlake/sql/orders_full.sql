-- Every fact row with its customer, product, calendar and location attributes (left joins).
SELECT f.order_id, f.order_uuid, f.customer_id, f.product_id, f.time_id, f.location_id, f.quantity, f.unit_price,
       f.total_amount, f.discount_pct, f.final_amount, f.profit, f.order_status, f.payment_method, f.delivery_days,
       f.is_returned, f.ordered_at, f.shipped_at, f.delivered_at, f.ingested_at, f.order_date,
       c.customer_uuid, c.full_name, c.membership_tier, c.city AS customer_city, c.country AS customer_country,
       p.product_uuid, p.product_name, p.category, p.subcategory, p.brand,
       t.full_date, t.year, t.month, t.week, t.day_name,
       l.region, l.city AS location_city, l.country AS location_country
FROM wh_orders f
LEFT JOIN wh_customers c ON f.customer_id = c.customer_id
LEFT JOIN wh_products p ON f.product_id = p.product_id
LEFT JOIN wh_calendar t ON f.time_id = t.time_id
LEFT JOIN wh_locations l ON f.location_id = l.location_id
