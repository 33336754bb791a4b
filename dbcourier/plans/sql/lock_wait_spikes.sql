-- Scrapes whose lock-wait count is at least 5 and 3 times the mean of the 12 preceding scrapes.
WITH s AS (
  SELECT server, scraped_at FROM global_status UNION SELECT server, scraped_at FROM lock_waits
), g AS (
  SELECT s.server, s.scraped_at, count(DISTINCT w.wait_id) AS value
  FROM s LEFT JOIN lock_waits w ON w.server = s.server AND w.scraped_at = s.scraped_at
  GROUP BY s.server, s.scraped_at
), b AS (
  SELECT *, avg(value) OVER w AS baseline, count(*) OVER w AS prior
  FROM g WINDOW w AS (PARTITION BY server ORDER BY scraped_at ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT server, scraped_at, CAST(value AS BIGINT) AS value, CAST(baseline AS DOUBLE) AS baseline
FROM b WHERE prior >= 1 AND value >= 5 AND value >= 3 * baseline
