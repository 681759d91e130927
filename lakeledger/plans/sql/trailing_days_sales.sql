-- Valid sales of the last 30 days before 2025-12-15 and later.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method, sale_date, sale_timestamp, year, month, day, processing_timestamp, is_valid, profit_margin, customer_segment, month_name, quarter, day_of_week FROM valid WHERE sale_date >= DATE '2025-12-15' - INTERVAL 30 DAY
