-- Per region orders, revenue, average and distinct customers.
SELECT region, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM valid GROUP BY region
