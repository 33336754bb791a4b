-- The sales contract table's columns, no rows.
SELECT * FROM sales_contract LIMIT 0
