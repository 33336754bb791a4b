SELECT server, source_server, scraped_at, lag(scraped_at) OVER w AS prev_scraped_at,
  seconds_behind_source AS seconds_behind,
  seconds_behind_source - lag(seconds_behind_source) OVER w AS change_seconds, io_state, sql_state
FROM (SELECT DISTINCT * FROM replica_status)
WINDOW w AS (PARTITION BY server, source_server ORDER BY scraped_at)
