-- Valid sales whose folder date lies in November 2025.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method, sale_date, sale_timestamp, year, month, day, processing_timestamp, is_valid, profit_margin, customer_segment, month_name, quarter, day_of_week FROM valid WHERE make_date(year, month, day) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
