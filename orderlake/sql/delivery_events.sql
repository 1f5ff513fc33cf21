-- One delivery event per fact row, dated 2027-01-01.
SELECT 'D' || order_uuid AS delivery_uuid, order_uuid, order_status AS status,
       (['Swiftline', 'Parcelo', 'Kuriero', 'Northpost'])[(order_id % 4) + 1] AS carrier,
       upper('tr' || lpad(CAST(order_id % 100000000 AS VARCHAR), 8, '0')) AS tracking_no,
       TIMESTAMP '2027-01-01 00:00:00' AS updated_at
FROM wh_orders
