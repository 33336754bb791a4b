-- Growth per day of each base table between measurements, and whole days until 1024 MiB.
WITH d AS (
  SELECT DISTINCT server, measured_at, table_schema, table_name,
         (data_length + index_length)::HUGEINT AS size
  FROM table_stats WHERE table_schema = 'app' AND table_type = 'BASE TABLE'
), l AS (
  SELECT *, lag(measured_at) OVER w AS prev_measured_at, lag(size) OVER w AS psize
  FROM d WINDOW w AS (PARTITION BY server, table_name ORDER BY measured_at)
), s AS (
  SELECT *, date_diff('second', prev_measured_at, measured_at)::HUGEINT AS secs, (size - psize) AS grown,
         (1073741824::HUGEINT - size) AS remaining
  FROM l WHERE prev_measured_at IS NOT NULL
)
SELECT server, table_name, measured_at, prev_measured_at,
       CAST(CAST((size * 200 + 1048576) // 2097152 AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) AS total_mb,
       CASE WHEN secs = 0 OR grown IS NULL THEN NULL ELSE
       CAST(CAST(sign(grown) * ((abs(grown) * 86400 * 200 + 1048576 * secs) // (2 * 1048576 * secs)) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2)) END AS growth_mb_per_day,
       CASE WHEN grown > 0 AND remaining > 0 AND secs > 0
            THEN CAST((remaining * secs + grown * 86400 - 1) // (grown * 86400) AS BIGINT) END AS days_to_limit
FROM s
