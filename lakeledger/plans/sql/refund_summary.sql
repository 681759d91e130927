-- Refunds (negative amounts) per year/month folder and product: count, refunded value and distinct customers.
SELECT year, month, product_name, count(*) AS refunds,
       CAST(-sum(total_amount) AS DECIMAL(22,2)) AS refund_value,
       count(DISTINCT customer_id) AS refund_customers
FROM typed WHERE total_amount < 0
GROUP BY year, month, product_name
