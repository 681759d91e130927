-- Monthly revenue per region with the previous month that has sales.
SELECT region, year, month, orders, revenue, prev_month_revenue,
       CASE WHEN prev_month_revenue <> 0
            THEN CAST(revenue - prev_month_revenue AS DOUBLE) / CAST(prev_month_revenue AS DOUBLE) * 100 END
         AS growth_percentage
FROM (
  SELECT region, year, month, orders, revenue,
         lag(revenue) OVER (PARTITION BY region ORDER BY year, month) AS prev_month_revenue
  FROM (SELECT region, year, month, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue FROM valid GROUP BY region, year, month)
)
