-- Duplicate key values and dangling non-null foreign keys of the warehouse tables.
SELECT 'duplicate_key' AS "check", 'wh_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM wh_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_customers', 'customer_uuid', customer_uuid, count(*) FROM wh_customers WHERE customer_uuid IS NOT NULL GROUP BY customer_uuid HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM wh_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_products', 'product_uuid', product_uuid, count(*) FROM wh_products WHERE product_uuid IS NOT NULL GROUP BY product_uuid HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_calendar', 'time_id', CAST(time_id AS VARCHAR), count(*) FROM wh_calendar WHERE time_id IS NOT NULL GROUP BY time_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_calendar', 'full_date', CAST(full_date AS VARCHAR), count(*) FROM wh_calendar WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_locations', 'location_id', CAST(location_id AS VARCHAR), count(*) FROM wh_locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_orders', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM wh_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'wh_orders', 'order_uuid', order_uuid, count(*) FROM wh_orders WHERE order_uuid IS NOT NULL GROUP BY order_uuid HAVING count(*) > 1
UNION ALL SELECT 'dangling_fk', 'wh_orders', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM wh_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'dangling_fk', 'wh_orders', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM wh_orders
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM wh_products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'dangling_fk', 'wh_orders', 'time_id', CAST(time_id AS VARCHAR), count(*) FROM wh_orders
  WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM wh_calendar WHERE time_id IS NOT NULL) GROUP BY time_id
UNION ALL SELECT 'dangling_fk', 'wh_orders', 'location_id', CAST(location_id AS VARCHAR), count(*) FROM wh_orders
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM wh_locations WHERE location_id IS NOT NULL) GROUP BY location_id
