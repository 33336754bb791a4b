-- Runs of successive scrapes in trouble, per server, with the nearest diagnostic capture.
WITH waits AS (
  SELECT server, scraped_at, count(*) AS n FROM (SELECT DISTINCT * FROM lock_waits) GROUP BY ALL
), stopped AS (
  SELECT DISTINCT server, scraped_at FROM replica_status
  WHERE coalesce(lower(io_state), '') <> 'yes' OR coalesce(lower(sql_state), '') <> 'yes'
), scrapes AS (
  SELECT server, scraped_at FROM global_status UNION SELECT server, scraped_at FROM lock_waits
  UNION SELECT server, scraped_at FROM replica_status
), judged AS (
  SELECT s.server, s.scraped_at, coalesce(w.n, 0) AS n, d.server IS NOT NULL AS down,
         coalesce(w.n, 0) >= 5 OR d.server IS NOT NULL AS troubled
  FROM scrapes s LEFT JOIN waits w USING (server, scraped_at)
  LEFT JOIN stopped d ON d.server = s.server AND d.scraped_at = s.scraped_at
), numbered AS (
  SELECT *, count(*) FILTER (NOT troubled) OVER (PARTITION BY server ORDER BY scraped_at) AS calm_before FROM judged
), incidents AS (
  SELECT server, min(scraped_at) AS started_at, max(scraped_at) AS last_at, count(*) AS scrapes,
         max(n) AS peak_lock_waits, count(*) FILTER (down) AS replica_down
  FROM numbered WHERE troubled GROUP BY server, calm_before
), captures AS (
  SELECT DISTINCT server, captured_at FROM statements
), nearest AS (
  SELECT i.server, i.started_at, c.captured_at,
         row_number() OVER (PARTITION BY i.server, i.started_at
                            ORDER BY abs(epoch_us(c.captured_at) - epoch_us(i.started_at)), c.captured_at) AS place
  FROM incidents i JOIN captures c USING (server)
)
SELECT i.*, n.captured_at FROM incidents i
LEFT JOIN nearest n ON n.server = i.server AND n.started_at = i.started_at AND n.place = 1
