-- Digests whose mean time per call at least doubled from one ISO week to the next (10+ calls in both).
WITH t AS (
  SELECT server, scraped_at, lag(scraped_at) OVER (PARTITION BY server ORDER BY scraped_at) AS prev_scraped_at
  FROM (SELECT DISTINCT server, scraped_at FROM digest_snapshots)
), c AS (
  SELECT d.*, t.prev_scraped_at FROM digest_snapshots d
  JOIN t ON d.server = t.server AND d.scraped_at = t.scraped_at WHERE t.prev_scraped_at IS NOT NULL
), j AS (
  SELECT c.*, p.count_star AS p_count, p.sum_timer_wait AS p_time
  FROM c LEFT JOIN digest_snapshots p
    ON p.server = c.server AND p.scraped_at = c.prev_scraped_at
   AND p.schema_name IS NOT DISTINCT FROM c.schema_name AND p.digest IS NOT DISTINCT FROM c.digest
), w AS (
  SELECT server, digest, date_trunc('week', scraped_at) AS week,
         sum(CASE WHEN p_count IS NULL OR count_star < p_count THEN count_star ELSE count_star - p_count END) AS calls,
         sum(CASE WHEN p_count IS NULL OR count_star < p_count THEN sum_timer_wait ELSE sum_timer_wait - p_time END::HUGEINT) AS t
  FROM j GROUP BY server, digest, date_trunc('week', scraped_at)
), b AS (SELECT * FROM w WHERE calls >= 10)
SELECT b.server, b.digest, CAST(b.week AS TIMESTAMP) AS week, CAST(b.calls AS BIGINT) AS calls,
       CAST(p.calls AS BIGINT) AS prev_calls,
       CAST(CAST(sign(b.t) * ((abs(b.t) * 2 + b.calls * 1000000) // (2 * b.calls * 1000000)) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(38,6)) AS mean_sec,
       CAST(CAST(sign(p.t) * ((abs(p.t) * 2 + p.calls * 1000000) // (2 * p.calls * 1000000)) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(38,6)) AS prev_mean_sec
FROM b JOIN b p ON p.server = b.server AND p.digest IS NOT DISTINCT FROM b.digest AND p.week + INTERVAL 7 DAY = b.week
WHERE b.t * p.calls >= 2 * p.t * b.calls AND p.t > 0
