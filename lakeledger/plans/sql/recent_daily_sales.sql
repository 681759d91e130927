-- Daily totals over the last 30 days.
SELECT sale_date, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM valid WHERE sale_date >= DATE '2025-12-15' - INTERVAL 30 DAY GROUP BY sale_date
