-- Every sales_contract row with the ISO week-year and two-digit week of its created_at.
SELECT printf('%d_%02d', isoyear(created_at), week(created_at)) AS iso_week, *
FROM sales_contract
