-- Base tables of schema app.
SELECT DISTINCT table_name FROM catalog_columns WHERE table_schema = 'app' AND table_type = 'BASE TABLE'
