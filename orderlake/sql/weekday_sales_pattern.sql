-- Orders and revenue per weekday from the calendar.
SELECT t.day_of_week, min(t.day_name) AS day_name, bool_or(t.is_weekend) AS is_weekend,
       count(*)::BIGINT AS orders, sum(f.final_amount)::DECIMAL(20,2) AS revenue,
       sum(f.final_amount)::DOUBLE / count(DISTINCT t.full_date) AS avg_daily_revenue
FROM wh_orders f JOIN wh_calendar t ON f.time_id = t.time_id
GROUP BY t.day_of_week
