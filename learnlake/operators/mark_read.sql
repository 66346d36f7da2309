-- Each student's read cursor: seen_at of the last read request by seq.
WITH r AS (
  SELECT seq, actor_id,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
  FROM api_requests WHERE action = 'mark_read' AND actor_id IS NOT NULL),
n AS (
  SELECT seq, actor_id,
    CASE WHEN json_type(b, '$.seen_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(b, '$.seen_at') = 'VARCHAR' AND regexp_full_match(b ->> '$.seen_at', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(b ->> '$.seen_at' AS DECIMAL(38,10)) END AS ms_n
  FROM r WHERE b IS NOT NULL),
ok AS (SELECT seq, actor_id, TRY_CAST(ms_n AS BIGINT) AS ms FROM n WHERE ms_n = floor(ms_n))
SELECT actor_id AS student_id, epoch_ms(arg_max(ms, seq)) AS seen_at FROM ok WHERE ms IS NOT NULL GROUP BY actor_id
