-- Each thread's last ten statements per capture, newest first.
WITH d AS (
  SELECT DISTINCT server, captured_at, thread_id, event_id, end_event_id, digest, timer_wait
  FROM statements
), r AS (
  SELECT *, row_number() OVER (PARTITION BY server, captured_at, thread_id ORDER BY event_id DESC) AS rk
  FROM d
)
SELECT server, captured_at, thread_id, event_id, CAST(rk AS INTEGER) AS rank, end_event_id, digest, timer_wait
FROM r WHERE rk <= 10
