-- Statements still running at each capture, joined to their session at the same capture.
WITH s AS (
  SELECT DISTINCT server, captured_at, thread_id, event_id, timer_wait, sql_text
  FROM statements WHERE end_event_id IS NULL
)
SELECT s.server, s.captured_at, s.thread_id, s.event_id, t.processlist_id, t.processlist_user,
       t.processlist_time,
       CAST(CAST((s.timer_wait::HUGEINT * 2 + 1000000) // 2000000 AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(26,6)) AS wait_sec,
       substring(s.sql_text, 1, 500) AS sql_text
FROM s JOIN threads t
  ON s.server = t.server AND s.captured_at = t.captured_at AND s.thread_id = t.thread_id
