-- Raw, valid and invalid record counts.
SELECT count(*) AS raw_records, count(*) FILTER (WHERE is_valid) AS valid_records,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_records
FROM enriched
