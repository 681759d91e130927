-- Per sale segment orders, revenue, average and distinct customers.
SELECT customer_segment, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS customer_count
FROM valid GROUP BY customer_segment
