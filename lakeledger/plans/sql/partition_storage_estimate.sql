-- Rows, revenue and estimated size per year/month folder.
SELECT year, month, count(*) AS records, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) * 100 AS estimated_storage_kb
FROM valid GROUP BY year, month
