-- Estimated versus stored bytes per year/month of processed sales.
WITH est AS (SELECT year, month, count(*) AS records FROM valid GROUP BY year, month),
stored AS (
  SELECT CAST(regexp_extract(object_key, '^processed/sales/year=([0-9]+)/month=([0-9]+)/', 1) AS INTEGER) AS year,
         CAST(regexp_extract(object_key, '^processed/sales/year=([0-9]+)/month=([0-9]+)/', 2) AS INTEGER) AS month,
         count(*) AS files, CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS stored_bytes
  FROM current_objects
  WHERE zone = 'processed' AND regexp_matches(object_key, '^processed/sales/year=([0-9]+)/month=([0-9]+)/')
  GROUP BY 1, 2
)
SELECT COALESCE(e.year, s.year) AS year, COALESCE(e.month, s.month) AS month,
       COALESCE(records, 0) AS records, COALESCE(records, 0) * 100 AS estimated_storage_kb,
       COALESCE(files, 0) AS files, COALESCE(stored_bytes, 0) AS stored_bytes
FROM est e FULL OUTER JOIN stored s ON e.year = s.year AND e.month = s.month
