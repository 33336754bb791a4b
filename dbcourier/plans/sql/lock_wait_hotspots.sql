-- Per server, locked table and UTC hour: waits, distinct blockers and requesters, longest wait.
SELECT server, lock_table, date_trunc('hour', scraped_at) AS hour,
       CAST(count(DISTINCT wait_id) AS BIGINT) AS waits,
       CAST(count(DISTINCT blocking_thread_id) AS BIGINT) AS blockers,
       CAST(count(DISTINCT requesting_thread_id) AS BIGINT) AS requesters,
       CAST(max(date_diff('second', wait_started, scraped_at)) AS BIGINT) AS longest_wait_sec
FROM lock_waits GROUP BY server, lock_table, date_trunc('hour', scraped_at)
