-- Refunds with the latest earlier sale of the same customer and product, and what is left of that sale.
SELECT r.refund_id, r.customer_id, r.product_name, r.refunded_amount, r.original_sale_id, r.original_amount,
       CAST(CASE WHEN original_sale_id IS NOT NULL
            THEN original_amount - sum(refunded_amount) OVER (PARTITION BY original_sale_id) END AS DECIMAL(22,2)) AS original_net
FROM (
  SELECT f.sale_id AS refund_id, any_value(f.customer_id) AS customer_id, any_value(f.product_name) AS product_name,
         CAST(-any_value(f.total_amount) AS DECIMAL(12,2)) AS refunded_amount,
         max((s.sale_timestamp, s.sale_id, s.total_amount)) FILTER (s.sale_id IS NOT NULL) AS original,
         original[2] AS original_sale_id, original[3] AS original_amount
  FROM current_sales f LEFT JOIN current_sales s
    ON f.customer_id = s.customer_id AND f.product_name = s.product_name
   AND s.total_amount > 0 AND s.sale_timestamp < f.sale_timestamp
  WHERE f.total_amount < 0 GROUP BY f.sale_id
) r
