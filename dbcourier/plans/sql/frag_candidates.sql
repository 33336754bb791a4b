-- Large fragmented InnoDB base tables of each server's latest measurement.
WITH latest AS (
  SELECT DISTINCT s.server, s.measured_at, s.table_schema, s.table_name, s.table_type, s.engine,
         s.data_length, s.index_length, s.data_free
  FROM table_stats s
  JOIN (SELECT server, max(measured_at) AS measured_at FROM table_stats GROUP BY server) m
    ON s.server = m.server AND s.measured_at = m.measured_at
  WHERE s.table_schema = 'app' AND s.table_type = 'BASE TABLE'
)
SELECT server, table_name,
       CAST(CAST(((data_length + index_length)::HUGEINT * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS total_mb,
       CAST(CAST((data_free::HUGEINT * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS free_mb,
       CAST(CAST((data_free::HUGEINT * 20000 + (data_length + index_length)) // (2 * (data_length + index_length)::HUGEINT) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS free_pct,
       'OPTIMIZE TABLE `' || table_schema || '`.`' || table_name || '`;' AS optimize_sql
FROM latest
WHERE engine = 'InnoDB'
  AND data_length + index_length >= 268435456
  AND data_free >= 33554432
  AND data_free::HUGEINT * 10 >= (data_length + index_length)::HUGEINT
