-- Every version of each sale id with the period in which it was current.
SELECT sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
       sale_date, sale_timestamp, year, month, day,
       CAST(row_number() OVER sale AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER sale AS valid_to
FROM (
  SELECT *, lag(fields) OVER (PARTITION BY sale_id ORDER BY landed_at) AS fields_before
  FROM (
    SELECT *,
      row(customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
          sale_date, sale_timestamp, year, month, day) AS fields,
      row_number() OVER (
        PARTITION BY sale_id, landed_at
        ORDER BY customer_id ASC NULLS LAST, product_name ASC NULLS LAST, quantity ASC NULLS LAST,
                 unit_price ASC NULLS LAST, total_amount ASC NULLS LAST, region ASC NULLS LAST,
                 payment_method ASC NULLS LAST, sale_date ASC NULLS LAST, sale_timestamp ASC NULLS LAST,
                 year ASC NULLS LAST, month ASC NULLS LAST, day ASC NULLS LAST) AS place
    FROM typed WHERE sale_id IS NOT NULL AND landed_at IS NOT NULL
  ) WHERE place = 1
) WHERE fields IS DISTINCT FROM fields_before
WINDOW sale AS (PARTITION BY sale_id ORDER BY landed_at)
