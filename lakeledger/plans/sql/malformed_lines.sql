-- Current JSON lines that are not one complete JSON object.
SELECT source_path AS file_path, line_no, corrupt_record AS line, landed_at
FROM raw_json_sales WHERE corrupt_record IS NOT NULL
