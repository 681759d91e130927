-- The 10 most frequent ordered product pairs of one customer (brute force).
WITH pairs AS (
  SELECT a.customer_id, a.product_name AS product1, b.product_name AS product2
  FROM valid a JOIN valid b ON a.customer_id = b.customer_id AND a.sale_id < b.sale_id
)
SELECT product1, product2, count(*) AS co_occurrences FROM pairs GROUP BY product1, product2
ORDER BY co_occurrences DESC, product1 ASC NULLS LAST, product2 ASC NULLS LAST LIMIT 10
