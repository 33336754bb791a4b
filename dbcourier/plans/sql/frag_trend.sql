-- Each base table's size and free space per measurement with the change since its previous one.
WITH d AS (
  SELECT DISTINCT server, measured_at, table_schema, table_name,
         (data_length + index_length)::HUGEINT AS size, data_free::HUGEINT AS free
  FROM table_stats WHERE table_schema = 'app' AND table_type = 'BASE TABLE'
), l AS (
  SELECT *, lag(measured_at) OVER w AS prev_measured_at, lag(size) OVER w AS psize, lag(free) OVER w AS pfree
  FROM d WINDOW w AS (PARTITION BY server, table_name ORDER BY measured_at)
)
SELECT server, table_name, measured_at, prev_measured_at,
       CAST(CAST((size * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS total_mb,
       CAST(CAST((free * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS free_mb,
       CAST(CAST(sign(size - psize) * ((abs(size - psize) * 200 + 1048576) // 2097152) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS total_change_mb,
       CAST(CAST(sign(free - pfree) * ((abs(free - pfree) * 200 + 1048576) // 2097152) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS free_change_mb
FROM l
