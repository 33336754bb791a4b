-- Per scrape, the roots of lock-wait chains with the threads they hold up.
WITH RECURSIVE waits AS (
  SELECT DISTINCT server, scraped_at, requesting_thread_id AS thread, blocking_thread_id AS blocker FROM lock_waits
), chain AS (
  SELECT server, scraped_at, blocker AS root, thread, TRUE AS direct FROM waits w
  WHERE blocker IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM waits o WHERE o.server = w.server AND o.scraped_at = w.scraped_at AND o.thread = w.blocker)
  UNION
  SELECT c.server, c.scraped_at, c.root, w.thread, FALSE FROM chain c
  JOIN waits w ON w.server = c.server AND w.scraped_at = c.scraped_at AND w.blocker = c.thread
), roots AS (
  SELECT server, scraped_at, root AS root_thread_id, count(DISTINCT thread) FILTER (direct) AS direct,
         count(DISTINCT thread) AS blocked
  FROM chain GROUP BY ALL
), latest AS (
  SELECT server, captured_at, thread_id, arg_max(coalesce(sql_text, chr(1)), event_id) AS sql_text
  FROM statements GROUP BY ALL
)
SELECT r.*, t.processlist_id, t.processlist_user,
       CASE WHEN s.sql_text <> chr(1) THEN substr(s.sql_text, 1, 500) END AS sql_text
FROM roots r
LEFT JOIN threads t ON t.server = r.server AND t.captured_at = r.scraped_at AND t.thread_id = r.root_thread_id
LEFT JOIN latest s ON s.server = r.server AND s.captured_at = r.scraped_at AND s.thread_id = r.root_thread_id
