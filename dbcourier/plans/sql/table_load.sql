-- Per server and table: statements that read it, those that write it, and their time.
WITH events AS (
  SELECT server, thread_id, event_id,
         arg_max({'text': digest_text, 'schema': current_schema, 'time': timer_wait}, captured_at) AS e
  FROM statements WHERE end_event_id IS NOT NULL GROUP BY ALL
), mentions AS (
  SELECT server, thread_id, event_id, e, unnest(regexp_extract_all(e.text,
         '(?i)(?:^\s*UPDATE|\b(?:DELETE\s+FROM|FROM|JOIN|INTO))\s*`[^`]+`(?:\s*\.\s*`[^`]+`)?')) AS m
  FROM events
), named AS (
  SELECT server, thread_id, event_id, e.time AS picos, m ~ '(?i)^\s*(UPDATE|INTO|DELETE)[\s\S]*' AS written,
         regexp_extract_all(m, '`([^`]+)`', 1) AS names, e.schema AS current_schema
  FROM mentions
), used AS (
  SELECT server, thread_id, event_id, lower(CASE WHEN len(names) = 2 THEN names[1] ELSE current_schema END) AS table_schema,
         lower(names[-1]) AS table_name, bool_or(written) AS written, any_value(picos) AS picos
  FROM named GROUP BY ALL
)
SELECT server, table_schema, table_name, count(*) FILTER (NOT written) AS reads, count(*) FILTER (written) AS writes,
       CAST(CAST((coalesce(sum(picos::HUGEINT), 0) * 2 + 1000000000) // 2000000000 AS DECIMAL(38,0)) * 0.001::DECIMAL(4,3) AS DECIMAL(38,3)) AS total_sec
FROM used GROUP BY server, table_schema, table_name
