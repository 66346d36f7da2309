-- Final state of each graded submission; the last accepted grade wins.
WITH r AS (
  SELECT q.seq, q.received_at, q.channel, TRY_CAST(NULLIF(regexp_extract(q.path, '([0-9]+)', 1), '') AS BIGINT) AS id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles a ON a.id = q.actor_id
  WHERE q.action = 'grade_submission' AND NOT a.blocked AND a.role IN ('instructor', 'admin')),
t AS (
  SELECT seq, received_at, id,
         CASE WHEN json_type(b, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (json_type(b, '$.score') = 'VARCHAR' AND regexp_full_match(b ->> '$.score', '-?[0-9]+(\.[0-9]+)?'))
              THEN TRY_CAST(TRY_CAST(b ->> '$.score' AS DECIMAL(38,10)) AS DECIMAL(18,4)) END AS score,
         coalesce(channel = 'console' AND json_type(b, '$.score') = 'NULL', false) AS cleared,
         CASE WHEN json_type(b, '$.feedback') = 'VARCHAR' THEN b ->> '$.feedback' END AS feedback
  FROM r WHERE b IS NOT NULL),
ok AS (SELECT * FROM t WHERE id IN (SELECT id FROM assignment_submissions) AND (score IS NOT NULL OR cleared))
SELECT id AS submission_id, 'graded' AS status, arg_max_null(score, seq) AS score, arg_max_null(feedback, seq) AS feedback,
       arg_max_null(received_at, seq) AS graded_at
FROM ok GROUP BY id
