-- Distinct raw rows of the sales contract table.
SELECT DISTINCT * FROM sales_contract
