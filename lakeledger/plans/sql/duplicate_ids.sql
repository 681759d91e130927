-- Sale ids seen more than once.
SELECT sale_id, count(*) AS duplicate_count FROM sale_records GROUP BY sale_id HAVING count(*) > 1
