-- Per sales channel orders, revenue, average and first sale date.
SELECT channel, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       min(sale_date) AS first_sale_date
FROM typed WHERE sale_id IS NOT NULL AND total_amount > 0 GROUP BY channel
