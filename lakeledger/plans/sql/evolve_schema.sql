-- Current JSON records under the union of all fields.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
       sale_date, sale_timestamp, year, month, day, channel, coupon_code
FROM raw_json_sales
