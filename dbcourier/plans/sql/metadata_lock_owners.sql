-- Metadata locks with their owning session; ownerless locks kept.
SELECT l.server, l.captured_at, l.object_schema, l.object_name, l.lock_type, l.lock_status,
       l.owner_thread_id, t.processlist_id, t.processlist_user
FROM metadata_locks l LEFT JOIN threads t
  ON l.server = t.server AND l.captured_at = t.captured_at AND l.owner_thread_id = t.thread_id
