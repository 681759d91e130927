-- Valid sales within the warehouse text limits, without the validity flag.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method, sale_date, sale_timestamp, year, month, day, processing_timestamp, profit_margin, customer_segment, month_name, quarter, day_of_week FROM valid
WHERE COALESCE(length(sale_id) <= 50, TRUE) AND COALESCE(length(customer_id) <= 50, TRUE)
  AND COALESCE(length(region) <= 50, TRUE) AND COALESCE(length(payment_method) <= 50, TRUE)
  AND COALESCE(length(product_name) <= 100, TRUE) AND COALESCE(length(customer_segment) <= 20, TRUE)
  AND COALESCE(length(month_name) <= 20, TRUE) AND COALESCE(length(day_of_week) <= 20, TRUE)
