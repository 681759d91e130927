-- Monthly distinct customers and revenue by segment for month-start customers.
WITH month_start AS (
  SELECT customer_id FROM valid WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING day(min(sale_date)) = 1
)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS cohort_month, customer_segment,
       count(DISTINCT customer_id) AS new_customers, CAST(sum(total_amount) AS DECIMAL(22,2)) AS cohort_revenue
FROM valid WHERE customer_id IN (SELECT customer_id FROM month_start)
GROUP BY 1, 2
