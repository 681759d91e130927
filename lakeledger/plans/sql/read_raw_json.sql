-- Records of the current JSON files.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
       sale_date, sale_timestamp, year, month, day, channel, corrupt_record, source_path
FROM raw_json_sales
