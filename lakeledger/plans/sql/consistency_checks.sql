-- Amount mismatches and future dates among valid sales.
SELECT 'Invalid amounts' AS check_type, count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL AND total_amount <> quantity * unit_price) AS issue_count FROM valid
UNION ALL
SELECT 'Future dates', count(*) FILTER (WHERE sale_date > DATE '2025-12-15') FROM valid
