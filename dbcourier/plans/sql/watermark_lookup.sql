-- Saved watermark of each key-exported table, 0 when missing or null.
SELECT t.table_name, CAST(coalesce(c.last_id, 0) AS BIGINT) AS last_id
FROM (VALUES ('sales_contract'), ('all_types')) t(table_name)
LEFT JOIN export_control c ON c.table_name = t.table_name
