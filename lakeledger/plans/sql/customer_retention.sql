-- Per first-purchase month: customers active again N months later and their share of the cohort.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS active_month
  FROM valid WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), first AS (
  SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month
)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.active_month) AS INTEGER) AS months_since_first,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       count(*) / CAST(any_value(s.cohort_size) AS DOUBLE) * 100 AS retention_pct
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
