-- Row count of every given table.
SELECT 'topic_customers' AS table_name, count(*)::BIGINT AS rows FROM topic_customers
UNION ALL SELECT 'topic_products', count(*) FROM topic_products
UNION ALL SELECT 'topic_orders', count(*) FROM topic_orders
UNION ALL SELECT 'topic_deliveries', count(*) FROM topic_deliveries
UNION ALL SELECT 'wh_customers', count(*) FROM wh_customers
UNION ALL SELECT 'wh_products', count(*) FROM wh_products
UNION ALL SELECT 'wh_calendar', count(*) FROM wh_calendar
UNION ALL SELECT 'wh_locations', count(*) FROM wh_locations
UNION ALL SELECT 'wh_orders', count(*) FROM wh_orders
UNION ALL SELECT 'wh_daily_sales', count(*) FROM wh_daily_sales
