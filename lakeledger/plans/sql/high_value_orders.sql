-- The 20 largest valid sales of at least 1000.
SELECT sale_id, customer_id, product_name, total_amount, region, sale_date
FROM valid WHERE total_amount >= 1000
ORDER BY total_amount DESC, sale_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_name ASC NULLS LAST,
         region ASC NULLS LAST, sale_date ASC NULLS LAST
LIMIT 20
