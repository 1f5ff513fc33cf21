-- The three gate checks with the first failing one marked.
WITH c AS (
  SELECT count(*) FILTER (WHERE order_uuid IS NULL) AS c0, count(*) FILTER (WHERE final_amount < 0) AS c1,
         count(*) AS c2 FROM wh_orders)
SELECT 'null_order_uuid' AS "check", c0::BIGINT AS observed, c0 = 0 AS passed, c0 <> 0 AS first_failure FROM c
UNION ALL SELECT 'negative_final_amount', c1::BIGINT, c1 = 0, c0 = 0 AND c1 <> 0 FROM c
UNION ALL SELECT 'non_empty', c2::BIGINT, c2 > 0, c0 = 0 AND c1 = 0 AND c2 = 0 FROM c
