-- Per payment method totals.
SELECT payment_method, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM valid GROUP BY payment_method
