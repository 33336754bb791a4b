-- Per server and counter, increments and rates between successive samples, across restarts.
WITH s AS (
  SELECT server, scraped_at,
         CASE lower(variable_name) WHEN 'questions' THEN 'Questions' WHEN 'slow_queries' THEN 'Slow_queries'
              WHEN 'innodb_row_lock_waits' THEN 'Innodb_row_lock_waits' WHEN 'aborted_connects' THEN 'Aborted_connects' END AS variable_name,
         CASE WHEN regexp_full_match(trim(variable_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(variable_value) AS BIGINT) END AS value
  FROM global_status
  WHERE lower(variable_name) IN ('questions', 'slow_queries', 'innodb_row_lock_waits', 'aborted_connects')
), v AS (
  SELECT server, scraped_at, variable_name, min(value) AS value FROM s WHERE value IS NOT NULL
  GROUP BY server, scraped_at, variable_name
), l AS (
  SELECT *, lag(value) OVER w AS pv, lag(scraped_at) OVER w AS pt
  FROM v WINDOW w AS (PARTITION BY server, variable_name ORDER BY scraped_at)
)
SELECT server, scraped_at, variable_name,
       CAST(CASE WHEN value < pv THEN value ELSE value - pv END AS BIGINT) AS delta,
       CAST(date_diff('second', pt, scraped_at) AS BIGINT) AS seconds,
       CAST(CASE WHEN value < pv THEN value ELSE value - pv END AS DOUBLE) / date_diff('second', pt, scraped_at) AS rate
FROM l WHERE pt IS NOT NULL
