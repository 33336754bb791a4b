-- Per capture, objects with waiting metadata-lock requests: waiting, granted, holders, longest holder.
WITH j AS (
  SELECT l.server, l.captured_at, l.object_type, l.object_schema, l.object_name, l.lock_status,
         l.owner_thread_id, t.processlist_time
  FROM metadata_locks l LEFT JOIN threads t
    ON t.server = l.server AND t.captured_at = l.captured_at AND t.thread_id = l.owner_thread_id
)
SELECT server, captured_at, object_type, object_schema, object_name,
       CAST(count(*) FILTER (WHERE lock_status = 'PENDING') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE lock_status = 'GRANTED') AS BIGINT) AS granted,
       CAST(count(DISTINCT owner_thread_id) FILTER (WHERE lock_status = 'GRANTED') AS BIGINT) AS holders,
       max(processlist_time) FILTER (WHERE lock_status = 'GRANTED') AS longest_hold_time
FROM j
GROUP BY server, captured_at, object_type, object_schema, object_name
HAVING count(*) FILTER (WHERE lock_status = 'PENDING') > 0
