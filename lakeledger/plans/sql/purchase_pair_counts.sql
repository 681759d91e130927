-- Ordered sale pairs per customer and product pair (brute force).
WITH pairs AS (
  SELECT a.customer_id, a.product_name AS product1, b.product_name AS product2
  FROM valid a JOIN valid b ON a.customer_id = b.customer_id AND a.sale_id < b.sale_id
)
SELECT customer_id, product1, product2, count(*) AS pairs FROM pairs GROUP BY customer_id, product1, product2
