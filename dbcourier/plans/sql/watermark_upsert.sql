-- The control table after both key tables' watermarks advance (insert or replace).
WITH w AS (
  SELECT t.table_name, coalesce(c.last_id, 0) AS last_id
  FROM (VALUES ('sales_contract'), ('all_types')) t(table_name)
  LEFT JOIN export_control c ON c.table_name = t.table_name
), n AS (
  SELECT w.table_name,
         coalesce(CASE w.table_name
           WHEN 'sales_contract' THEN (SELECT max(id) FROM sales_contract s WHERE s.id > w.last_id)
           ELSE (SELECT max(id) FROM all_types a WHERE a.id > w.last_id) END, w.last_id) AS last_id
  FROM w
)
SELECT table_name, last_id FROM export_control WHERE table_name NOT IN (SELECT table_name FROM n)
UNION ALL SELECT table_name, CAST(last_id AS BIGINT) FROM n
