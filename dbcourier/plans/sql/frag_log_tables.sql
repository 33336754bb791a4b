-- Log, session and history tables of schema app (any type) in each server's latest measurement.
WITH latest AS (
  SELECT DISTINCT s.server, s.measured_at, s.table_schema, s.table_name, s.table_type, s.engine,
         s.data_length, s.index_length, s.data_free
  FROM table_stats s
  JOIN (SELECT server, max(measured_at) AS measured_at FROM table_stats GROUP BY server) m
    ON s.server = m.server AND s.measured_at = m.measured_at
  WHERE s.table_schema = 'app'
    AND (lower(s.table_name) LIKE '%log%' OR lower(s.table_name) LIKE '%session%'
         OR lower(s.table_name) LIKE '%history%' OR lower(s.table_name) LIKE '%\_h' ESCAPE '\')
)
SELECT server, table_name,
       CAST(CAST(((data_length + index_length)::HUGEINT * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS total_mb,
       CAST(CAST((data_free::HUGEINT * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS free_mb,
       CASE WHEN data_length + index_length = 0 THEN NULL
            ELSE CAST(CAST((data_free::HUGEINT * 20000 + (data_length + index_length)) // (2 * (data_length + index_length)::HUGEINT) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) END AS free_pct
FROM latest
