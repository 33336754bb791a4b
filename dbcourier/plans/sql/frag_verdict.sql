-- Maintenance verdict per base table of each server's latest measurement (first match).
WITH latest AS (
  SELECT DISTINCT s.server, s.measured_at, s.table_schema, s.table_name, s.table_type, s.engine,
         s.data_length, s.index_length, s.data_free
  FROM table_stats s
  JOIN (SELECT server, max(measured_at) AS measured_at FROM table_stats GROUP BY server) m
    ON s.server = m.server AND s.measured_at = m.measured_at
  WHERE s.table_schema = 'app' AND s.table_type = 'BASE TABLE'
), sized AS (
  SELECT server, table_name, engine, (data_length + index_length)::HUGEINT AS size, data_free::HUGEINT AS free
  FROM latest
)
SELECT server, table_name, engine, CAST(size AS BIGINT) AS size_bytes, CAST(free AS BIGINT) AS free_bytes,
       CASE WHEN size >= 1073741824 AND free >= 134217728 AND free * 10 >= size THEN 'optimize_now'
            WHEN size >= 268435456 AND free >= 33554432 AND free * 10 >= size THEN 'review'
            WHEN size >= 41943040 AND free >= 4194304 AND free * 10 >= size THEN 'monitor'
            WHEN size > 0 AND free >= 4194304 AND free * 5 >= size THEN 'hold'
            ELSE 'keep' END AS verdict,
       (lower(table_name) LIKE '%log%' OR lower(table_name) LIKE '%session%'
        OR lower(table_name) LIKE '%history%' OR lower(table_name) LIKE '%\_h' ESCAPE '\') AS log_like
FROM sized
