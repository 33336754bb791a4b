-- Columns of schema app's base tables with their ordinal positions and data types.
SELECT DISTINCT table_name, column_name, ordinal_position, data_type
FROM catalog_columns WHERE table_schema = 'app' AND table_type = 'BASE TABLE'
