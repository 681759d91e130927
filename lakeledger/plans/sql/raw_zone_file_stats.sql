-- Files, deliveries, rewrites and current lines per raw day folder.
WITH per_path AS (
  SELECT file_path, count(*) FILTER (WHERE line_no = 1) AS deliveries FROM raw_lines GROUP BY file_path
), cur AS (
  SELECT file_path, count(*) AS current_lines FROM current_lines GROUP BY file_path
)
SELECT regexp_extract(p.file_path, '^(.*/)', 1) AS folder,
       count(*) FILTER (WHERE p.file_path LIKE '%.json') AS json_files,
       count(*) FILTER (WHERE p.file_path LIKE '%.csv') AS csv_files,
       CAST(sum(deliveries) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE deliveries > 1) AS rewritten_files,
       CAST(COALESCE(sum(current_lines), 0) AS BIGINT) AS current_lines
FROM per_path p LEFT JOIN cur c USING (file_path) GROUP BY 1
