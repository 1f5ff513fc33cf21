-- Per topic partition: messages, offset range and gaps, publish-time range.
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp" FROM topic_customers
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM topic_products
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM topic_orders
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM topic_deliveries)
SELECT topic, "partition", count(*)::BIGINT AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS offset_gaps,
       min("timestamp") AS first_published, max("timestamp") AS last_published
FROM t GROUP BY topic, "partition"
