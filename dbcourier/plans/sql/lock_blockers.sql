-- Per scrape, threads blocking lock waits, with the blocking session when captured.
WITH g AS (
  SELECT server, scraped_at, blocking_thread_id, count(DISTINCT wait_id) AS waits,
         count(DISTINCT requesting_thread_id) AS requesters
  FROM lock_waits WHERE blocking_thread_id IS NOT NULL
  GROUP BY server, scraped_at, blocking_thread_id
)
SELECT g.server, g.scraped_at, g.blocking_thread_id, CAST(g.waits AS BIGINT) AS waits,
       CAST(g.requesters AS BIGINT) AS requesters, t.processlist_id, t.processlist_user, t.processlist_time
FROM g LEFT JOIN threads t
  ON t.server = g.server AND t.captured_at = g.scraped_at AND t.thread_id = g.blocking_thread_id
