-- Every version on every day, in the class its age gives it.
WITH versions AS (
  SELECT *, lead(born) OVER (PARTITION BY zone, object_key ORDER BY last_modified, is_latest, version_id) AS next_born
  FROM (SELECT DISTINCT ON (zone, object_key, version_id) *, CAST(last_modified AS DATE) AS born FROM object_inventory)
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(born) FROM versions), DATE '2025-12-15', INTERVAL 1 DAY)) AS DATE) AS day
), aged AS (
  SELECT day, zone, coalesce(size_bytes, 0) AS size, coalesce(next_born <= day, FALSE) AS replaced,
         CASE WHEN next_born <= day THEN next_born ELSE day END - born AS age
  FROM versions JOIN days ON born <= day WHERE NOT is_delete_marker
), classed AS (
  SELECT *, CASE
    WHEN zone = 'raw' THEN CASE WHEN age >= 365 THEN 'DEEP_ARCHIVE' WHEN age >= 90 THEN 'GLACIER' WHEN age >= 30 THEN 'STANDARD_IA' ELSE 'STANDARD' END
    WHEN zone = 'processed' THEN CASE WHEN age >= 180 THEN 'GLACIER' WHEN age >= 90 THEN 'STANDARD_IA' ELSE 'STANDARD' END
    WHEN zone = 'archive' THEN CASE WHEN age >= 91 THEN 'DEEP_ARCHIVE' WHEN age >= 1 THEN 'GLACIER' ELSE 'STANDARD' END
    WHEN zone = 'results' AND age >= 30 THEN 'EXPIRED' ELSE 'STANDARD' END AS storage_class
  FROM aged
)
SELECT day, zone, storage_class,
       CAST(coalesce(sum(size) FILTER (WHERE NOT replaced), 0) AS BIGINT) AS current_bytes,
       CAST(coalesce(sum(size) FILTER (WHERE replaced), 0) AS BIGINT) AS replaced_bytes,
       CAST(sum(size) AS DOUBLE) / 1099511627776 * any_value(usd_per_tb_month) AS monthly_usd
FROM classed LEFT JOIN tier_prices USING (storage_class) GROUP BY day, zone, storage_class
