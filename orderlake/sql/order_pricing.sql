-- Exact repricing from the product's price and cost, rounded half-up at each step (integer cents).
WITH t AS (
  SELECT f.order_id, f.quantity AS q, CAST(f.discount_pct * 100 AS HUGEINT) AS d_bp,
         CAST(p.cost_price * 100 AS HUGEINT) AS c_cents, CAST(p.unit_price * 100 AS HUGEINT) * f.quantity AS total_cents
  FROM wh_orders f JOIN wh_products p ON f.product_id = p.product_id),
u AS (SELECT *, total_cents * (10000 - d_bp) AS num FROM t),
v AS (SELECT *, sign(num) * ((2 * abs(num) + 10000) // 20000) AS final_cents FROM u)
SELECT order_id, CAST(total_cents AS DECIMAL(18,0)) * 0.01 ::DECIMAL(10,2) AS total_amount,
       (CAST(final_cents AS DECIMAL(18,0)) * 0.01)::DECIMAL(10,2) AS final_amount,
       (CAST(final_cents - c_cents * q AS DECIMAL(18,0)) * 0.01)::DECIMAL(10,2) AS profit
FROM v
