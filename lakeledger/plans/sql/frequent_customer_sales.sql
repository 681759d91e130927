-- Valid sales of customers with at least three valid sales.
WITH frequent AS (
  SELECT customer_id FROM valid WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(*) >= 3
)
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method, sale_date, sale_timestamp, year, month, day, processing_timestamp, is_valid, profit_margin, customer_segment, month_name, quarter, day_of_week FROM valid WHERE customer_id IN (SELECT customer_id FROM frequent)
