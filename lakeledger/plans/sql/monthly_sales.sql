-- Monthly totals for 2024.
SELECT year, month, month_name, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM valid WHERE year = 2024 GROUP BY year, month, month_name
