-- Records and late records per UTC landing day.
SELECT landed_date, count(*) AS records, count(*) FILTER (WHERE delay_days > 1) AS late_records,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days, min(sale_day) AS oldest_sale_day
FROM (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, make_date(year, month, day) AS sale_day,
         CAST(timezone('UTC', landed_at) AS DATE) - make_date(year, month, day) AS delay_days
  FROM sale_records
) GROUP BY landed_date
