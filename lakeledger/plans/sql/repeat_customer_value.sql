-- Customers with at least two valid sales.
SELECT customer_id, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS lifetime_value
FROM valid GROUP BY customer_id HAVING count(*) >= 2
