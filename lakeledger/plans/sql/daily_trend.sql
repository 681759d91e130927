-- Daily totals with weekday over the last 7 days.
SELECT sale_date, day_of_week, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS daily_revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM valid WHERE sale_date >= DATE '2025-12-15' - INTERVAL 7 DAY GROUP BY sale_date, day_of_week
