-- Top 20 repeat customers by lifetime value.
SELECT * FROM (
  SELECT customer_id, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS lifetime_value, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
         max(sale_date) AS last_order_date, min(sale_date) AS first_order_date
  FROM valid GROUP BY customer_id HAVING count(*) >= 2
)
ORDER BY lifetime_value DESC, customer_id ASC NULLS LAST, total_orders ASC, avg_order_value ASC,
         last_order_date ASC NULLS LAST, first_order_date ASC NULLS LAST
LIMIT 20
