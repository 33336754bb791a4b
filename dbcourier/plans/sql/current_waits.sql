-- What each session is waiting on at each capture.
SELECT w.server, w.captured_at, w.thread_id, w.event_id, t.processlist_id, t.processlist_user,
       w.event_name, w.object_schema, w.object_name,
       CAST(CAST((w.timer_wait::HUGEINT * 2 + 1000000) // 2000000 AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(26,6)) AS wait_sec
FROM wait_events w JOIN threads t
  ON w.server = t.server AND w.captured_at = t.captured_at AND w.thread_id = t.thread_id
WHERE w.end_event_id IS NULL
