-- Per server and wait event: completed waits, total and longest seconds.
WITH g AS (
  SELECT server, event_name, count(*) AS waits, sum(timer_wait::HUGEINT) AS t, max(timer_wait::HUGEINT) AS m
  FROM wait_events WHERE end_event_id IS NOT NULL AND timer_wait IS NOT NULL
  GROUP BY server, event_name
)
SELECT server, event_name, CAST(waits AS BIGINT) AS waits,
       CAST(CAST((t * 2 + 1000000) // 2000000 AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(38,6)) AS total_sec,
       CAST(CAST((m * 2 + 1000000) // 2000000 AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(26,6)) AS max_sec
FROM g
