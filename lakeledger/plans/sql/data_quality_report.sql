-- Seven quality checks over all records: repeated rows as stored, all else as typed.
SELECT 'missing_sale_id' AS check_name, count(*) FILTER (WHERE sale_id IS NULL) AS issue_count FROM typed
UNION ALL SELECT 'bad_amount', count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) FROM typed
UNION ALL SELECT 'missing_date', count(*) FILTER (WHERE sale_date IS NULL) FROM typed
UNION ALL SELECT 'duplicate_id_rows', COALESCE(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM typed WHERE sale_id IS NOT NULL GROUP BY sale_id)
UNION ALL SELECT 'amount_mismatch', count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL AND total_amount <> quantity * unit_price) FROM typed
UNION ALL SELECT 'future_date', count(*) FILTER (WHERE sale_date > DATE '2025-12-15') FROM typed
UNION ALL SELECT 'repeated_rows', COALESCE(sum(n - 1), 0)
  FROM (SELECT count(*) AS n FROM sale_records
        GROUP BY sale_id, customer_id, product_name, quantity, unit_price, total_amount, region, payment_method,
                 sale_date, sale_timestamp, year, month, day, channel, landed_at)
