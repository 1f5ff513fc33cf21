-- Orders, revenue and share of all facts per stored status.
SELECT order_status, count(*)::BIGINT AS orders, sum(final_amount)::DECIMAL(20,2) AS revenue,
       count(*)::DOUBLE / (SELECT count(*) FROM wh_orders) AS share
FROM wh_orders GROUP BY order_status
