-- Per server and digest: completed events counted once (latest captured copy).
WITH e AS (
  SELECT server, thread_id, event_id, x.digest, x.digest_text, x.timer_wait, x.rows_examined
  FROM (SELECT server, thread_id, event_id,
               arg_max({'digest': digest, 'digest_text': digest_text, 'timer_wait': timer_wait,
                        'rows_examined': rows_examined}, captured_at) AS x
        FROM statements WHERE end_event_id IS NOT NULL
        GROUP BY server, thread_id, event_id)
), g AS (
  SELECT server, digest, min(digest_text) AS digest_text, count(*) AS calls,
         sum(timer_wait::HUGEINT) AS t, sum(rows_examined) AS r
  FROM e GROUP BY server, digest
)
SELECT server, digest, digest_text, CAST(calls AS BIGINT) AS calls, CAST(t AS DECIMAL(38,0)) AS sum_timer_wait,
       CAST(CAST((t * 2 + 1000000000) // 2000000000 AS DECIMAL(38,0)) * 0.001::DECIMAL(4,3) AS DECIMAL(38,3)) AS total_sec,
       CAST(CAST((t * 2 + calls * 1000000) // (2 * calls * 1000000) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(38,6)) AS avg_sec,
       CAST(r AS BIGINT) AS sum_rows_examined
FROM g
