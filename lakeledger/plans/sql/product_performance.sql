-- Per product rows, revenue, mean unit price and profit.
SELECT product_name, count(*) AS units_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(unit_price) AS DOUBLE) / NULLIF(count(unit_price), 0) AS avg_unit_price,
       CAST(sum(profit_margin) AS DECIMAL(22,2)) AS total_profit
FROM valid GROUP BY product_name
