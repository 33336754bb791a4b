-- Per-digest increments between each server's successive snapshots, restarting after resets.
WITH t AS (
  SELECT server, scraped_at, lag(scraped_at) OVER (PARTITION BY server ORDER BY scraped_at) AS prev_scraped_at
  FROM (SELECT DISTINCT server, scraped_at FROM digest_snapshots)
), c AS (
  SELECT d.*, t.prev_scraped_at FROM digest_snapshots d
  JOIN t ON d.server = t.server AND d.scraped_at = t.scraped_at
  WHERE t.prev_scraped_at IS NOT NULL
), j AS (
  SELECT c.*, p.count_star AS p_count, p.sum_timer_wait AS p_time, p.sum_rows_examined AS p_rows
  FROM c LEFT JOIN digest_snapshots p
    ON p.server = c.server AND p.scraped_at = c.prev_scraped_at
   AND p.schema_name IS NOT DISTINCT FROM c.schema_name AND p.digest IS NOT DISTINCT FROM c.digest
)
SELECT server, scraped_at, prev_scraped_at, schema_name, digest, digest_text,
       CAST(CASE WHEN p_count IS NULL OR count_star < p_count THEN count_star ELSE count_star - p_count END AS BIGINT) AS calls,
       CAST(CASE WHEN p_count IS NULL OR count_star < p_count THEN sum_timer_wait ELSE sum_timer_wait - p_time END AS DECIMAL(26,0)) AS sum_timer_wait,
       CAST(CASE WHEN p_count IS NULL OR count_star < p_count THEN sum_rows_examined ELSE sum_rows_examined - p_rows END AS BIGINT) AS sum_rows_examined
FROM j
