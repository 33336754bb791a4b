-- Per server, the 20 digests with most time from snapshot increments in [2026-12-24, 2026-12-31).
WITH t AS (
  SELECT server, scraped_at, lag(scraped_at) OVER (PARTITION BY server ORDER BY scraped_at) AS prev_scraped_at
  FROM (SELECT DISTINCT server, scraped_at FROM digest_snapshots)
), c AS (
  SELECT d.*, t.prev_scraped_at FROM digest_snapshots d
  JOIN t ON d.server = t.server AND d.scraped_at = t.scraped_at
  WHERE t.prev_scraped_at IS NOT NULL
    AND d.scraped_at >= TIMESTAMP '2026-12-24 00:00:00' AND d.scraped_at < TIMESTAMP '2026-12-31 00:00:00'
), j AS (
  SELECT c.*, p.count_star AS p_count, p.sum_timer_wait AS p_time
  FROM c LEFT JOIN digest_snapshots p
    ON p.server = c.server AND p.scraped_at = c.prev_scraped_at
   AND p.schema_name IS NOT DISTINCT FROM c.schema_name AND p.digest IS NOT DISTINCT FROM c.digest
), inc AS (
  SELECT server, digest,
         CASE WHEN p_count IS NULL OR count_star < p_count THEN count_star ELSE count_star - p_count END AS calls,
         CASE WHEN p_count IS NULL OR count_star < p_count THEN sum_timer_wait ELSE sum_timer_wait - p_time END::HUGEINT AS t
  FROM j
), g AS (
  SELECT server, digest, sum(calls) AS calls, sum(t) AS t FROM inc GROUP BY server, digest
), r AS (
  SELECT *, row_number() OVER (PARTITION BY server ORDER BY t DESC, digest ASC NULLS FIRST) AS rk FROM g
)
SELECT server, CAST(rk AS INTEGER) AS rank, digest, CAST(calls AS BIGINT) AS calls,
       CAST(CAST(sign(t) * ((abs(t) * 2 + 1000000000) // 2000000000) AS DECIMAL(38,0)) * 0.001::DECIMAL(4,3) AS DECIMAL(38,3)) AS total_sec,
       CASE WHEN calls = 0 THEN NULL ELSE
       CAST(CAST(sign(t) * sign(calls) * ((abs(t) * 2 + abs(calls) * 1000000) // (2 * abs(calls) * 1000000)) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(38,6)) END AS avg_sec
FROM r WHERE rk <= 20
