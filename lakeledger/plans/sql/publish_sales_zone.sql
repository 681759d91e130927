-- Rows of the valid sales and their summaries: those landed before July 2025, the same again, then all.
WITH landed AS (
  SELECT *, landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS early FROM typed WHERE sale_id IS NOT NULL AND total_amount > 0
), runs AS (
  SELECT publication, landed.* FROM landed JOIN (VALUES (1), (2), (3)) AS p(publication) ON early OR publication = 3
)
SELECT CAST(publication AS INTEGER) AS publication, 'sales' AS dataset, count(*) AS rows FROM runs GROUP BY publication
UNION ALL SELECT publication, 'daily_summary', count(*) FROM (SELECT DISTINCT publication, year, month, day, sale_date FROM runs) GROUP BY publication
UNION ALL SELECT publication, 'product_summary', count(*) FROM (SELECT DISTINCT publication, product_name FROM runs) GROUP BY publication
UNION ALL SELECT publication, 'region_summary', count(*) FROM (SELECT DISTINCT publication, region FROM runs) GROUP BY publication
