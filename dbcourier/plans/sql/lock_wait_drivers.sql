-- Correlation of each digest's calls with lock waits in the same and the next intervals.
WITH times AS (
  SELECT server, scraped_at, lag(scraped_at) OVER (PARTITION BY server ORDER BY scraped_at) AS start_at,
         row_number() OVER (PARTITION BY server ORDER BY scraped_at) AS i
  FROM (SELECT DISTINCT server, scraped_at FROM digest_snapshots)
), waits AS (
  SELECT t.server, t.i, count(w.wait_id) AS waits FROM times t
  LEFT JOIN lock_waits w ON w.server = t.server AND w.scraped_at > t.start_at AND w.scraped_at <= t.scraped_at
  WHERE t.start_at IS NOT NULL GROUP BY ALL
), calls AS (
  SELECT c.server, t.i, c.digest,
         sum(CASE WHEN p.count_star <= c.count_star THEN c.count_star - p.count_star ELSE c.count_star END) AS calls
  FROM digest_snapshots c JOIN times t ON t.server = c.server AND t.scraped_at = c.scraped_at AND t.start_at IS NOT NULL
  LEFT JOIN digest_snapshots p ON p.server = c.server AND p.scraped_at = t.start_at AND p.digest = c.digest
       AND p.schema_name IS NOT DISTINCT FROM c.schema_name
  GROUP BY ALL
), digests AS (SELECT DISTINCT server, digest FROM digest_snapshots WHERE digest IS NOT NULL),
lags AS (SELECT CAST(unnest(range(4)) AS INTEGER) AS lag),
pairs AS (
  SELECT d.server, d.digest, l.lag, w.waits AS y, CASE WHEN w.i IS NOT NULL THEN coalesce(c.calls, 0) END AS x
  FROM digests d CROSS JOIN lags l
  LEFT JOIN waits e ON e.server = d.server
  LEFT JOIN waits w ON w.server = d.server AND w.i = e.i + l.lag
  LEFT JOIN calls c ON c.server = d.server AND c.digest = d.digest AND c.i = e.i
)
SELECT server, digest, lag, count(y) AS pairs,
       CASE WHEN count(y) >= 3 AND min(x) < max(x) AND min(y) < max(y)
            THEN round(corr(CAST(x AS DOUBLE), CAST(y AS DOUBLE)), 4) END AS correlation
FROM pairs GROUP BY ALL
