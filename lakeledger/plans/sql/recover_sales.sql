-- Sales that gain an amount from quantity and price, or a date from the timestamp, validated again.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
       sale_date, sale_timestamp, year, month, day,
       TIMESTAMPTZ '2025-12-15 00:00:00+00' AS processing_timestamp,
       COALESCE(sale_id IS NOT NULL AND total_amount > 0, FALSE) AS is_valid,
       CAST(CASE WHEN total_amount > 0 THEN ROUND(total_amount * 0.15, 2) ELSE 0 END AS DECIMAL(10,2)) AS profit_margin,
       CASE WHEN total_amount >= 1000 THEN 'Premium' WHEN total_amount >= 500 THEN 'Standard' ELSE 'Basic' END AS customer_segment,
       strftime(sale_date, '%B') AS month_name, CAST(quarter(sale_date) AS INTEGER) AS quarter,
       strftime(sale_date, '%A') AS day_of_week, amount_recovered, date_recovered
FROM (
  SELECT * REPLACE (
      COALESCE(total_amount, TRY_CAST(quantity * unit_price AS DECIMAL(12,2))) AS total_amount,
      COALESCE(sale_date, CAST(sale_timestamp AS DATE)) AS sale_date,
      CASE WHEN sale_date IS NULL AND sale_timestamp IS NOT NULL THEN year(sale_timestamp) ELSE year END AS year,
      CASE WHEN sale_date IS NULL AND sale_timestamp IS NOT NULL THEN month(sale_timestamp) ELSE month END AS month,
      CASE WHEN sale_date IS NULL AND sale_timestamp IS NOT NULL THEN day(sale_timestamp) ELSE day END AS day),
    total_amount IS NULL AND TRY_CAST(quantity * unit_price AS DECIMAL(12,2)) IS NOT NULL AS amount_recovered,
    sale_date IS NULL AND sale_timestamp IS NOT NULL AS date_recovered
  FROM typed
)
WHERE amount_recovered OR date_recovered
