-- Rows of each day D in 2026-12-02..2027-01-05 created in [D-1 05:00, D 05:00), with D.
-- Whole-row distinct on raw values, then text trimmed of Unicode white space and null spellings nulled.
WITH k AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS ws),
d AS (SELECT DISTINCT * FROM sales_contract WHERE created_at >= TIMESTAMP '2026-12-01 05:00:00' AND created_at < TIMESTAMP '2027-01-05 05:00:00')
SELECT CAST(CAST(created_at - INTERVAL 5 HOUR AS DATE) + INTERVAL 1 DAY AS DATE) AS day,
       id,
       CASE WHEN lower(trim(contract_no, k.ws)) IN ('null', 'none', 'nan') OR trim(contract_no, k.ws) IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN NULL ELSE trim(contract_no, k.ws) END AS contract_no,
       CASE WHEN lower(trim(issue_date, k.ws)) IN ('null', 'none', 'nan') OR trim(issue_date, k.ws) IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN NULL ELSE trim(issue_date, k.ws) END AS issue_date,
       fiscal_year,
       created_at,
       updated_at,
       CASE WHEN lower(trim(customer_name, k.ws)) IN ('null', 'none', 'nan') OR trim(customer_name, k.ws) IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN NULL ELSE trim(customer_name, k.ws) END AS customer_name,
       CASE WHEN lower(trim(product_code, k.ws)) IN ('null', 'none', 'nan') OR trim(product_code, k.ws) IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN NULL ELSE trim(product_code, k.ws) END AS product_code,
       CASE WHEN lower(trim(channel, k.ws)) IN ('null', 'none', 'nan') OR trim(channel, k.ws) IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN NULL ELSE trim(channel, k.ws) END AS channel,
       amount,
       CASE WHEN lower(trim(currency, k.ws)) IN ('null', 'none', 'nan') OR trim(currency, k.ws) IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN NULL ELSE trim(currency, k.ws) END AS currency,
       CASE WHEN lower(trim(memo, k.ws)) IN ('null', 'none', 'nan') OR trim(memo, k.ws) IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN NULL ELSE trim(memo, k.ws) END AS memo
FROM d, k
