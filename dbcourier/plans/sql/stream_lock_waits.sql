-- Lock waits per server and tumbling UTC hour.
SELECT server, date_trunc('hour', scraped_at) AS window_start,
       date_trunc('hour', scraped_at) + INTERVAL 1 HOUR AS window_end,
       CAST(count(DISTINCT wait_id) AS BIGINT) AS waits
FROM lock_waits GROUP BY server, date_trunc('hour', scraped_at)
