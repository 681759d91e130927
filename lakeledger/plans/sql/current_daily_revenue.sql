-- Daily orders and revenue over the latest landed version of each sale id.
SELECT sale_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM (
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
) WHERE total_amount > 0
GROUP BY sale_date
