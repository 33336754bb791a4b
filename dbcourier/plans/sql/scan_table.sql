-- The sales contract table as read.
SELECT * FROM sales_contract
