-- One line per server and day: statements, slow queries, lock waits and replication.
WITH samples AS (
  SELECT server, lower(variable_name) AS counter, scraped_at, min(CAST(trim(variable_value) AS BIGINT)) AS value
  FROM global_status
  WHERE lower(variable_name) IN ('questions', 'slow_queries') AND regexp_full_match(trim(variable_value), '[+-]?[0-9]+')
  GROUP BY ALL
), increments AS (
  SELECT server, counter, scraped_at, value, lag(value) OVER (PARTITION BY server, counter ORDER BY scraped_at) AS previous
  FROM samples
), counted AS (
  SELECT server, CAST(scraped_at AS DATE) AS day, counter,
         CAST(sum(CASE WHEN value < previous THEN value ELSE value - previous END) AS BIGINT) AS n
  FROM increments WHERE previous IS NOT NULL GROUP BY ALL
), peaks AS (
  SELECT server, CAST(scraped_at AS DATE) AS day, max(n) AS n
  FROM (SELECT server, scraped_at, count(DISTINCT wait_id) AS n FROM lock_waits GROUP BY ALL) GROUP BY ALL
), replicas AS (
  SELECT server, CAST(scraped_at AS DATE) AS day, max(seconds_behind_source) AS behind,
         count(DISTINCT scraped_at) FILTER (coalesce(lower(io_state), '') <> 'yes' OR coalesce(lower(sql_state), '') <> 'yes') AS down
  FROM replica_status GROUP BY ALL
), days AS (
  SELECT DISTINCT server, CAST(scraped_at AS DATE) AS day FROM global_status
  UNION SELECT server, day FROM peaks UNION SELECT server, day FROM replicas
)
SELECT d.server, d.day, q.n AS questions, s.n AS slow_queries, coalesce(p.n, 0) AS peak_lock_waits,
       r.behind AS max_seconds_behind, coalesce(r.down, 0) AS replica_down
FROM days d
LEFT JOIN counted q ON q.server = d.server AND q.day = d.day AND q.counter = 'questions'
LEFT JOIN counted s ON s.server = d.server AND s.day = d.day AND s.counter = 'slow_queries'
LEFT JOIN peaks p ON p.server = d.server AND p.day = d.day
LEFT JOIN replicas r ON r.server = d.server AND r.day = d.day
