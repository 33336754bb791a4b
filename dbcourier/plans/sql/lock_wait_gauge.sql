-- Lock waits at every scrape of every server; 0 when none.
WITH s AS (
  SELECT server, scraped_at FROM global_status UNION SELECT server, scraped_at FROM lock_waits
)
SELECT s.server, s.scraped_at, 'mysql_innodb_lock_waits_current' AS metric,
       CAST(count(DISTINCT w.wait_id) AS BIGINT) AS value
FROM s LEFT JOIN lock_waits w ON w.server = s.server AND w.scraped_at = s.scraped_at
GROUP BY s.server, s.scraped_at
