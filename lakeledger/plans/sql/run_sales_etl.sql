-- Run counts of the batch job over the current JSON files.
SELECT count(*) AS raw_records,
       count(*) FILTER (WHERE sale_id IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(12,2)) > 0) AS valid_records,
       count(*) FILTER (WHERE NOT COALESCE(sale_id IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(12,2)) > 0, FALSE))
         AS invalid_records
FROM raw_json_sales
