-- Revenue per year/month folder as reported at month close (one grace day) versus after late records.
SELECT year, month, reported_records, reported_revenue, late_records, final_revenue,
       CAST(final_revenue - reported_revenue AS DECIMAL(22,2)) AS restated_revenue,
       CASE WHEN reported_revenue <> 0
            THEN CAST(final_revenue - reported_revenue AS DOUBLE) / CAST(reported_revenue AS DOUBLE) * 100 END
         AS restatement_pct
FROM (
  SELECT year, month,
         count(*) FILTER (WHERE on_time) AS reported_records,
         CAST(COALESCE(sum(total_amount) FILTER (WHERE on_time), 0) AS DECIMAL(22,2)) AS reported_revenue,
         count(*) FILTER (WHERE NOT on_time) AS late_records,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS final_revenue
  FROM (
    SELECT *, CAST(timezone('UTC', landed_at) AS DATE)
                <= last_day(make_date(year, month, 1)) + INTERVAL 1 DAY AS on_time
    FROM typed WHERE sale_id IS NOT NULL AND total_amount > 0
  )
  GROUP BY year, month
)
