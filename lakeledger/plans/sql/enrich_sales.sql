-- Every raw sale, typed and enriched.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method, sale_date, sale_timestamp, year, month, day, processing_timestamp, is_valid, profit_margin, customer_segment, month_name, quarter, day_of_week FROM enriched
