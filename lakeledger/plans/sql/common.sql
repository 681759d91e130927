-- Shared DuckDB definitions over the tables sale_records, raw_lines,
-- object_inventory and tier_prices: typed, enriched and valid sales, and the
-- current JSON records of the landing zone.
typed AS (
  SELECT
    sale_id, customer_id, product_name, quantity,
    TRY_CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
    TRY_CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
    region, payment_method,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(sale_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
         THEN TRY_CAST(sale_timestamp AS TIMESTAMP) END AS sale_timestamp,
    year, month, day, channel, landed_at
  FROM sale_records
),
enriched AS (
  SELECT
    sale_id, customer_id, product_name, quantity, unit_price, total_amount,
    region, payment_method, sale_date, sale_timestamp, year, month, day,
    TIMESTAMPTZ '2025-12-15 00:00:00+00' AS processing_timestamp,
    COALESCE(sale_id IS NOT NULL AND total_amount > 0, FALSE) AS is_valid,
    CAST(CASE WHEN total_amount > 0 THEN ROUND(total_amount * 0.15, 2) ELSE 0 END AS DECIMAL(10,2)) AS profit_margin,
    CASE WHEN total_amount >= 1000 THEN 'Premium' WHEN total_amount >= 500 THEN 'Standard' ELSE 'Basic' END AS customer_segment,
    strftime(sale_date, '%B') AS month_name,
    CAST(quarter(sale_date) AS INTEGER) AS quarter,
    strftime(sale_date, '%A') AS day_of_week
  FROM typed
),
valid AS (SELECT * FROM enriched WHERE is_valid),
current_sales AS (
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
),
line_starts AS (
  SELECT file_path, max(landed_at) AS delivery_start, arg_max(line, landed_at) AS first_line
  FROM raw_lines WHERE line_no = 1 GROUP BY file_path
),
current_lines AS (
  SELECT l.*, s.first_line FROM raw_lines l JOIN line_starts s USING (file_path)
  WHERE l.landed_at >= s.delivery_start
),
current_json AS (
  SELECT * FROM current_lines
  WHERE file_path LIKE '%.json' AND NOT regexp_full_match(line, '\s*')
),
json_records AS (
  SELECT
    file_path, line_no, line, landed_at,
    CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND regexp_full_match(line, '\s*\{.*\}\s*')
         ELSE FALSE END AS ok
  FROM current_json
),
raw_json_sales AS (
  SELECT
    CASE WHEN ok THEN json_extract_string(line, '$.sale_id') END AS sale_id,
    CASE WHEN ok THEN json_extract_string(line, '$.customer_id') END AS customer_id,
    CASE WHEN ok THEN json_extract_string(line, '$.product_name') END AS product_name,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.unit_price') AS DOUBLE) END AS unit_price,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.total_amount') AS DOUBLE) END AS total_amount,
    CASE WHEN ok THEN json_extract_string(line, '$.region') END AS region,
    CASE WHEN ok THEN json_extract_string(line, '$.payment_method') END AS payment_method,
    CASE WHEN ok THEN json_extract_string(line, '$.sale_date') END AS sale_date,
    CASE WHEN ok THEN json_extract_string(line, '$.sale_timestamp') END AS sale_timestamp,
    CAST(regexp_extract(file_path, '(^|/)year=([0-9]+)(/|$)', 2) AS INTEGER) AS year,
    CAST(regexp_extract(file_path, '(^|/)month=([0-9]+)(/|$)', 2) AS INTEGER) AS month,
    CAST(regexp_extract(file_path, '(^|/)day=([0-9]+)(/|$)', 2) AS INTEGER) AS day,
    CASE WHEN ok THEN json_extract_string(line, '$.channel') END AS channel,
    CASE WHEN NOT ok THEN line END AS corrupt_record,
    file_path AS source_path,
    CASE WHEN ok THEN json_extract_string(line, '$.coupon_code') END AS coupon_code,
    line_no, landed_at
  FROM json_records
),
current_objects AS (
  SELECT DISTINCT ON (zone, object_key, version_id) *
  FROM object_inventory WHERE is_latest AND NOT is_delete_marker
),
tiered AS (
  SELECT zone, object_key, version_id, size_bytes,
    CAST(DATE '2025-12-15' - CAST(last_modified AS DATE) AS INTEGER) AS age_days
  FROM current_objects
),
tiered_objects AS (
  SELECT *,
    CASE
      WHEN zone = 'raw' AND age_days >= 365 THEN 'DEEP_ARCHIVE'
      WHEN zone = 'archive' AND age_days >= 91 THEN 'DEEP_ARCHIVE'
      WHEN zone = 'processed' AND age_days >= 180 THEN 'GLACIER'
      WHEN zone = 'raw' AND age_days >= 90 THEN 'GLACIER'
      WHEN zone = 'processed' AND age_days >= 90 THEN 'STANDARD_IA'
      WHEN zone = 'raw' AND age_days >= 30 THEN 'STANDARD_IA'
      WHEN zone = 'results' AND age_days >= 30 THEN 'EXPIRED'
      WHEN zone = 'archive' AND age_days >= 1 THEN 'GLACIER'
      ELSE 'STANDARD'
    END AS storage_class
  FROM tiered
)
