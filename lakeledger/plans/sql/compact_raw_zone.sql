-- Current JSON lines per day folder; below the target size each folder gets one file.
WITH folders AS (
  SELECT regexp_extract(file_path, '^(.*/)', 1) AS folder, count(DISTINCT file_path) AS files_before
  FROM raw_lines WHERE file_path LIKE '%.json' GROUP BY 1
), kept AS (
  SELECT regexp_extract(file_path, '^(.*/)', 1) AS folder, count(*) AS lines, CAST(sum(strlen(line)) AS BIGINT) AS text_bytes
  FROM current_json GROUP BY 1
)
SELECT folder, files_before, CAST(lines IS NOT NULL AS BIGINT) AS files_after, coalesce(lines, 0) AS lines, coalesce(text_bytes, 0) AS text_bytes
FROM folders LEFT JOIN kept USING (folder)
