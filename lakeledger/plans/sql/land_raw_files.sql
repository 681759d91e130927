-- Every raw sale record with its thirteen fields.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
       sale_date, sale_timestamp, year, month, day
FROM sale_records
