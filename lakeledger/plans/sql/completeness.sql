-- Rows with an id, a positive amount and a readable date.
SELECT count(*) AS total_records, count(sale_id) AS records_with_sale_id,
       count(*) FILTER (WHERE total_amount > 0) AS records_with_positive_amount,
       count(sale_date) AS records_with_date
FROM typed
