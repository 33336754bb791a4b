-- Per server: base tables, total and free MiB, and tables per verdict.
WITH latest AS (
  SELECT DISTINCT s.server, s.measured_at, s.table_schema, s.table_name, s.table_type, s.engine,
         s.data_length, s.index_length, s.data_free
  FROM table_stats s
  JOIN (SELECT server, max(measured_at) AS measured_at FROM table_stats GROUP BY server) m
    ON s.server = m.server AND s.measured_at = m.measured_at
  WHERE s.table_schema = 'app' AND s.table_type = 'BASE TABLE'
), v AS (
  SELECT server, (data_length + index_length)::HUGEINT AS size, data_free::HUGEINT AS free,
         CASE WHEN (data_length + index_length) >= 1073741824 AND data_free >= 134217728 AND data_free::HUGEINT * 10 >= (data_length + index_length) THEN 'optimize_now'
              WHEN (data_length + index_length) >= 268435456 AND data_free >= 33554432 AND data_free::HUGEINT * 10 >= (data_length + index_length) THEN 'review'
              WHEN (data_length + index_length) >= 41943040 AND data_free >= 4194304 AND data_free::HUGEINT * 10 >= (data_length + index_length) THEN 'monitor'
              WHEN (data_length + index_length) > 0 AND data_free >= 4194304 AND data_free::HUGEINT * 5 >= (data_length + index_length) THEN 'hold'
              ELSE 'keep' END AS verdict
  FROM latest
), agg AS (
  SELECT server, count(*) AS tables, sum(size) AS size, sum(free) AS free,
         count(*) FILTER (WHERE verdict = 'optimize_now') AS optimize_now,
         count(*) FILTER (WHERE verdict = 'review') AS review,
         count(*) FILTER (WHERE verdict = 'monitor') AS monitor,
         count(*) FILTER (WHERE verdict = 'hold') AS hold,
         count(*) FILTER (WHERE verdict = 'keep') AS keep
  FROM v GROUP BY server
)
SELECT server, CAST(tables AS BIGINT) AS tables,
       CAST(CAST((size * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(24,2)) AS total_mb,
       CAST(CAST((free * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(24,2)) AS free_mb,
       CAST(optimize_now AS BIGINT) AS optimize_now, CAST(review AS BIGINT) AS review,
       CAST(monitor AS BIGINT) AS monitor, CAST(hold AS BIGINT) AS hold, CAST(keep AS BIGINT) AS keep
FROM agg
