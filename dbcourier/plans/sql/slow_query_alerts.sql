-- Scrapes where the Slow_queries rate exceeded 0.03 per minute (about two an hour) for 3 increments in a row.
WITH s AS (
  SELECT server, scraped_at,
         CASE WHEN regexp_full_match(trim(variable_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(variable_value) AS BIGINT) END AS value
  FROM global_status WHERE lower(variable_name) = 'slow_queries'
), v AS (
  SELECT server, scraped_at, min(value) AS value FROM s WHERE value IS NOT NULL GROUP BY server, scraped_at
), l AS (
  SELECT *, lag(value) OVER w AS pv, lag(scraped_at) OVER w AS pt
  FROM v WINDOW w AS (PARTITION BY server ORDER BY scraped_at)
), d AS (
  SELECT server, scraped_at,
         CAST(CASE WHEN value < pv THEN value ELSE value - pv END AS DOUBLE) / date_diff('second', pt, scraped_at) * 60 AS slow_per_minute
  FROM l WHERE pt IS NOT NULL
), r AS (
  SELECT *, sum(CASE WHEN slow_per_minute > 0.03 THEN 1 ELSE 0 END)
              OVER (PARTITION BY server ORDER BY scraped_at ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS run
  FROM d
)
SELECT server, scraped_at, slow_per_minute FROM r WHERE run = 3
