-- Quarantined rows per day folder and first failing rule.
SELECT year, month, day,
       CASE WHEN sale_id IS NULL THEN 'missing_id' WHEN total_amount IS NULL THEN 'missing_amount'
            ELSE 'non_positive_amount' END AS reason,
       count(*) AS records
FROM enriched WHERE NOT is_valid GROUP BY ALL
