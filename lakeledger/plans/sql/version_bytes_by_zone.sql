-- Current versus noncurrent bytes and delete markers per zone.
SELECT zone,
  count(*) FILTER (WHERE is_latest AND NOT is_delete_marker) AS current_objects,
  CAST(COALESCE(sum(size_bytes) FILTER (WHERE is_latest AND NOT is_delete_marker), 0) AS BIGINT) AS current_bytes,
  count(*) FILTER (WHERE NOT is_latest) AS noncurrent_versions,
  CAST(COALESCE(sum(size_bytes) FILTER (WHERE NOT is_latest), 0) AS BIGINT) AS noncurrent_bytes,
  count(*) FILTER (WHERE is_delete_marker) AS delete_markers
FROM (SELECT DISTINCT ON (zone, object_key, version_id) * FROM object_inventory) GROUP BY zone
