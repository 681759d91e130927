-- Monthly storage cost per zone and class.
SELECT zone, t.storage_class, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(sum(size_bytes) AS DOUBLE) / 1099511627776.0 * any_value(p.usd_per_tb_month) AS monthly_usd
FROM tiered_objects t LEFT JOIN tier_prices p USING (storage_class) GROUP BY zone, t.storage_class
