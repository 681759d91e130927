-- Row counts of the three summaries.
SELECT 'daily_summary' AS summary, count(*) AS rows FROM (SELECT DISTINCT year, month, day, sale_date FROM valid)
UNION ALL SELECT 'product_summary', count(*) FROM (SELECT DISTINCT product_name FROM valid)
UNION ALL SELECT 'region_summary', count(*) FROM (SELECT DISTINCT region FROM valid)
