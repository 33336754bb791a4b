-- Text values of the app base tables whose sanitised UTF-8 form exceeds 4000 bytes.
-- Text columns are those whose catalog data type is not numeric, temporal, bit or blob.
SELECT * FROM (
  SELECT 'all_types' AS table_name, 'c_date_text' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(c_date_text, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM all_types
  UNION ALL SELECT 'all_types' AS table_name, 'c_time' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(c_time, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM all_types
  UNION ALL SELECT 'all_types' AS table_name, 'c_char' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(c_char, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM all_types
  UNION ALL SELECT 'all_types' AS table_name, 'c_text' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(c_text, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM all_types
  UNION ALL SELECT 'all_types' AS table_name, 'c_enum' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(c_enum, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM all_types
  UNION ALL SELECT 'all_types' AS table_name, 'c_json' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(c_json, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM all_types
  UNION ALL SELECT 'export_control' AS table_name, 'table_name' AS column_name, CAST(table_name AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(table_name, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM export_control
  UNION ALL SELECT 'sales_contract' AS table_name, 'contract_no' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(contract_no, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM sales_contract
  UNION ALL SELECT 'sales_contract' AS table_name, 'issue_date' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(issue_date, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM sales_contract
  UNION ALL SELECT 'sales_contract' AS table_name, 'customer_name' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(customer_name, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM sales_contract
  UNION ALL SELECT 'sales_contract' AS table_name, 'product_code' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(product_code, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM sales_contract
  UNION ALL SELECT 'sales_contract' AS table_name, 'channel' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(channel, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM sales_contract
  UNION ALL SELECT 'sales_contract' AS table_name, 'currency' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(currency, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM sales_contract
  UNION ALL SELECT 'sales_contract' AS table_name, 'memo' AS column_name, CAST(id AS VARCHAR) AS row_key, CAST(strlen(replace(replace(replace(replace(memo, chr(0), ''), chr(13), ''), chr(10), ' '), chr(9), ' ')) AS BIGINT) AS bytes FROM sales_contract
) WHERE bytes > 4000
