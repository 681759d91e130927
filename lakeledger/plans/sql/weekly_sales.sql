-- Weekly totals over the last 90 days.
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS weekly_revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_name) AS products_sold
FROM valid WHERE sale_date >= DATE '2025-12-15' - INTERVAL 90 DAY GROUP BY 1
