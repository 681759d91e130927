-- Products ranked by 2024 revenue within each region.
SELECT product_name, region, orders, revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS regional_rank
FROM (SELECT product_name, region, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
      FROM valid WHERE year = 2024 GROUP BY product_name, region)
