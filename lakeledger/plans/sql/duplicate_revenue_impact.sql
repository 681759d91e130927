-- Per year/month folder: valid revenue as counted versus over the current version of each sale id.
WITH counted AS (
  SELECT year, month, count(*) AS valid_records, CAST(sum(total_amount) AS DECIMAL(22,2)) AS valid_revenue
  FROM valid GROUP BY year, month
), latest AS (
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
       sale_date, sale_timestamp, year, month, day, landed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY landed_at DESC, customer_id ASC NULLS LAST, product_name ASC NULLS LAST, quantity ASC NULLS LAST,
             unit_price ASC NULLS LAST, total_amount ASC NULLS LAST, region ASC NULLS LAST,
             payment_method ASC NULLS LAST, sale_date ASC NULLS LAST, sale_timestamp ASC NULLS LAST,
             year ASC NULLS LAST, month ASC NULLS LAST, day ASC NULLS LAST) AS rn
  FROM typed WHERE sale_id IS NOT NULL
) WHERE rn = 1
), current_rev AS (
  SELECT year, month, count(*) AS current_records, CAST(sum(total_amount) AS DECIMAL(22,2)) AS current_revenue
  FROM latest WHERE total_amount > 0 GROUP BY year, month
)
SELECT COALESCE(c.year, l.year) AS year, COALESCE(c.month, l.month) AS month,
       COALESCE(valid_records, 0) AS valid_records, COALESCE(valid_revenue, 0)::DECIMAL(22,2) AS valid_revenue,
       COALESCE(current_records, 0) AS current_records, COALESCE(current_revenue, 0)::DECIMAL(22,2) AS current_revenue,
       COALESCE(valid_records, 0) - COALESCE(current_records, 0) AS duplicate_records,
       CAST(COALESCE(valid_revenue, 0) - COALESCE(current_revenue, 0) AS DECIMAL(22,2)) AS duplicate_revenue
FROM counted c FULL OUTER JOIN current_rev l ON c.year = l.year AND c.month = l.month
