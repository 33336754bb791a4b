-- Each lock wait with the statement that waited and the last one its blocker had started.
WITH events AS (
  SELECT * FROM statements
  QUALIFY row_number() OVER (PARTITION BY server, thread_id, event_id ORDER BY captured_at DESC) = 1
), asked AS (
  SELECT wait_id, server, wait_started, 'waiting' AS side, requesting_thread_id AS thread_id FROM lock_waits
  UNION ALL
  SELECT wait_id, server, wait_started, 'blocking', blocking_thread_id FROM lock_waits
), found AS (
  SELECT a.wait_id, a.side, e.* FROM asked a
  JOIN events e ON e.server = a.server AND e.thread_id = a.thread_id AND e.started_at <= a.wait_started
  QUALIFY row_number() OVER (PARTITION BY a.wait_id, a.side ORDER BY e.started_at DESC, e.event_id DESC) = 1
)
SELECT w.wait_id, w.server, w.wait_started, substr(f.sql_text, 1, 500) AS waiting_sql,
       substr(b.sql_text, 1, 500) AS blocking_sql, b.digest AS blocking_digest, b.started_at AS blocking_started,
       CASE WHEN b.wait_id IS NULL THEN NULL
            WHEN b.timer_wait > CAST(epoch_us(w.wait_started) - epoch_us(b.started_at) AS HUGEINT) * 1000000 THEN TRUE
            WHEN b.end_event_id IS NULL OR b.timer_wait IS NULL THEN NULL
            ELSE FALSE END AS blocker_running
FROM lock_waits w
LEFT JOIN found f ON f.wait_id = w.wait_id AND f.side = 'waiting'
LEFT JOIN found b ON b.wait_id = w.wait_id AND b.side = 'blocking'
