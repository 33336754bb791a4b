-- Per key-exported table: watermark (0 if missing or null), largest key and distinct rows above it.
WITH w AS (
  SELECT t.table_name, coalesce((SELECT max(last_id) FROM export_control c WHERE c.table_name = t.table_name), 0) AS last_id
  FROM (VALUES ('sales_contract'), ('all_types')) t(table_name)
)
SELECT 'sales_contract' AS table_name, CAST(w.last_id AS BIGINT) AS last_id,
       (SELECT max(id) FROM sales_contract) AS max_id,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM sales_contract) d WHERE d.id > w.last_id) AS pending_rows
FROM w WHERE w.table_name = 'sales_contract'
UNION ALL
SELECT 'all_types', CAST(w.last_id AS BIGINT), (SELECT max(id) FROM all_types),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM all_types) d WHERE d.id > w.last_id)
FROM w WHERE w.table_name = 'all_types'
