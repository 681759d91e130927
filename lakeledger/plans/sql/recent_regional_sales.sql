-- Per region totals over the last 30 days.
SELECT region, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM valid WHERE sale_date >= DATE '2025-12-15' - INTERVAL 30 DAY GROUP BY region
