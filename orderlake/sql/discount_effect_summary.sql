-- Orders, revenue, profit, average and margin per discount level.
SELECT discount_pct, count(*)::BIGINT AS orders, sum(final_amount)::DECIMAL(20,2) AS revenue,
       sum(profit)::DECIMAL(20,2) AS profit,
       CAST(sign(sum(final_amount)) * ((2 * abs(CAST(sum(final_amount) * 100 AS HUGEINT)) + count(final_amount))
            // (2 * count(final_amount))) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       CASE WHEN sum(final_amount) <> 0 THEN sum(profit)::DOUBLE / sum(final_amount)::DOUBLE END AS margin
FROM wh_orders GROUP BY discount_pct
