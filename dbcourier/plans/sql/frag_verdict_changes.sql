WITH seen AS (
  SELECT DISTINCT server, table_name, measured_at,
    CAST(data_length AS HUGEINT) + index_length AS size, CAST(data_free AS HUGEINT) AS free
  FROM table_stats WHERE table_schema = 'app' AND table_type = 'BASE TABLE'
), judged AS (
  SELECT server, table_name, measured_at, CASE
    WHEN size >= 1073741824 AND free >= 134217728 AND free * 10 >= size THEN 'optimize_now'
    WHEN size >= 268435456 AND free >= 33554432 AND free * 10 >= size THEN 'review'
    WHEN size >= 41943040 AND free >= 4194304 AND free * 10 >= size THEN 'monitor'
    WHEN size > 0 AND free >= 4194304 AND free * 5 >= size THEN 'hold'
    ELSE 'keep' END AS verdict
  FROM seen
), compared AS (
  SELECT server, table_name, measured_at,
    lag(measured_at) OVER w AS prev_measured_at, lag(verdict) OVER w AS prev_verdict, verdict
  FROM judged WINDOW w AS (PARTITION BY server, table_name ORDER BY measured_at)
)
SELECT * FROM compared WHERE prev_verdict <> verdict
