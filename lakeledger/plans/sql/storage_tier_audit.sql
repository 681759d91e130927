-- Objects by the class the policy gives them and the class they are stored in, with both monthly costs.
SELECT g.*, g.bytes / 1099511627776.0 * p.usd_per_tb_month AS policy_usd,
       g.bytes / 1099511627776.0 * s.usd_per_tb_month AS stored_usd,
       g.bytes / 1099511627776.0 * s.usd_per_tb_month - g.bytes / 1099511627776.0 * p.usd_per_tb_month AS excess_usd
FROM (
  SELECT t.zone, t.storage_class AS policy_class, c.storage_class AS stored_class,
         count(*) AS objects, CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS bytes
  FROM tiered_objects t
  LEFT JOIN (SELECT DISTINCT zone, object_key, version_id, storage_class FROM object_storage_classes) c
    ON c.zone = t.zone AND c.object_key = t.object_key AND c.version_id = t.version_id
  GROUP BY ALL
) g
LEFT JOIN tier_prices p ON p.storage_class = g.policy_class
LEFT JOIN tier_prices s ON s.storage_class = g.stored_class
