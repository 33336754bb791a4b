-- Per server, the 20 digests with most total time in its latest digest summary.
WITH l AS (
  SELECT d.* FROM digest_snapshots d
  JOIN (SELECT server, max(scraped_at) AS scraped_at FROM digest_snapshots GROUP BY server) m
    ON d.server = m.server AND d.scraped_at = m.scraped_at
), r AS (
  SELECT *, row_number() OVER (PARTITION BY server ORDER BY sum_timer_wait DESC, digest ASC NULLS FIRST) AS rk FROM l
)
SELECT server, CAST(rk AS INTEGER) AS rank, digest, substring(digest_text, 1, 200) AS digest_text, count_star,
       CAST(CAST((sum_timer_wait::HUGEINT * 2 + 1000000000) // 2000000000 AS DECIMAL(38,0)) * 0.001::DECIMAL(4,3) AS DECIMAL(30,3)) AS total_sec,
       CAST(CAST((avg_timer_wait::HUGEINT * 2 + 1000000) // 2000000 AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(30,6)) AS avg_sec,
       sum_rows_examined
FROM r WHERE rk <= 20
