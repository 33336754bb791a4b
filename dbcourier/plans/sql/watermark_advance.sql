-- Per key-exported table: its watermark and the largest key above it (or the same watermark).
WITH w AS (
  SELECT t.table_name, coalesce(c.last_id, 0) AS last_id
  FROM (VALUES ('sales_contract'), ('all_types')) t(table_name)
  LEFT JOIN export_control c ON c.table_name = t.table_name
)
SELECT w.table_name, CAST(w.last_id AS BIGINT) AS last_id,
       CAST(coalesce(CASE w.table_name
         WHEN 'sales_contract' THEN (SELECT max(id) FROM sales_contract s WHERE s.id > w.last_id)
         ELSE (SELECT max(id) FROM all_types a WHERE a.id > w.last_id) END, w.last_id) AS BIGINT) AS new_last_id
FROM w
