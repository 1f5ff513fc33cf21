-- The ten highest-revenue products per category.
WITH p AS (
  SELECT pr.category, pr.product_id, pr.product_uuid, pr.product_name,
         sum(f.final_amount)::DECIMAL(20,2) AS revenue, count(*)::BIGINT AS orders
  FROM wh_orders f JOIN wh_products pr ON f.product_id = pr.product_id
  GROUP BY pr.category, pr.product_id, pr.product_uuid, pr.product_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_uuid) AS INTEGER) AS rank FROM p)
SELECT category, rank, product_id, product_uuid, product_name, revenue, orders FROM r WHERE rank <= 10
