-- Per base table of schema app: source rows, catalog columns and statements of 500 rows.
WITH c AS (
  SELECT table_name, CAST(count(DISTINCT column_name) AS INTEGER) AS columns
  FROM catalog_columns WHERE table_schema = 'app' AND table_type = 'BASE TABLE' GROUP BY table_name
), r AS (
  SELECT 'sales_contract' AS table_name, count(*) AS n FROM sales_contract
  UNION ALL SELECT 'all_types', count(*) FROM all_types
  UNION ALL SELECT 'export_control', count(*) FROM export_control
)
SELECT c.table_name, CAST(r.n AS BIGINT) AS source_rows, c.columns,
       CAST((r.n + 499) // 500 AS BIGINT) AS statements
FROM c JOIN r ON r.table_name = c.table_name
