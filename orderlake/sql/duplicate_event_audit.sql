-- Per topic: exact replays and keys whose messages disagree.
WITH t AS (
  SELECT topic, "key", "value" FROM topic_customers
  UNION ALL SELECT topic, "key", "value" FROM topic_products
  UNION ALL SELECT topic, "key", "value" FROM topic_orders
  UNION ALL SELECT topic, "key", "value" FROM topic_deliveries),
p AS (SELECT topic, "key", "value", count(*) AS copies FROM t GROUP BY topic, "key", "value"),
k AS (SELECT topic, "key", sum(copies) AS msgs, count(*) AS vals FROM p GROUP BY topic, "key")
SELECT topic, sum(msgs)::BIGINT AS messages, count("key")::BIGINT AS distinct_keys,
       (sum(msgs) - sum(vals))::BIGINT AS exact_replays,
       count(*) FILTER (WHERE "key" IS NOT NULL AND vals > 1)::BIGINT AS conflicting_keys
FROM k GROUP BY topic
