-- One-row profile of the valid sales.
SELECT count(*) AS records, min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       count(DISTINCT product_name) AS products, count(DISTINCT region) AS regions
FROM valid
