-- Recent totals by segment for customers frequent over all history.
WITH frequent AS (
  SELECT customer_id FROM valid WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(*) >= 3
)
SELECT customer_segment, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM valid
WHERE customer_id IN (SELECT customer_id FROM frequent) AND sale_date >= DATE '2025-12-15' - INTERVAL 60 DAY
GROUP BY customer_segment
