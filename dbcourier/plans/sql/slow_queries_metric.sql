-- The raw cumulative Slow_queries counter of every scrape reporting it.
SELECT server, scraped_at, 'mysql_slow_queries_total' AS metric,
       min(CASE WHEN regexp_full_match(trim(variable_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(variable_value) AS BIGINT) END) AS value
FROM global_status
WHERE lower(variable_name) = 'slow_queries'
GROUP BY server, scraped_at
