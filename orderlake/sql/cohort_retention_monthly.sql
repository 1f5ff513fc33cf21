-- First-order-month cohorts and their activity k months later.
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM wh_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS months_after, s.cohort_size::BIGINT AS cohort_size,
       count(*)::BIGINT AS active, count(*)::DOUBLE / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort)
GROUP BY c.cohort, months_after, s.cohort_size
