-- The latest landed version of each sale id.
SELECT * FROM current_sales
