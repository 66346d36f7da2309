-- New assignment rows from staff requests, with defaults for omitted fields.
WITH r AS (
  SELECT q.seq, q.received_at,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles a ON a.id = q.actor_id
  WHERE q.action = 'create_assignment' AND NOT a.blocked AND a.role IN ('instructor', 'admin')),
t AS (
  SELECT seq, received_at,
         CASE WHEN json_type(b, '$.title') = 'VARCHAR' THEN b ->> '$.title' END AS title,
         CASE WHEN json_type(b, '$.roadmap_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.roadmap_id')::BIGINT END AS rid,
         CASE WHEN json_type(b, '$.due_at') = 'VARCHAR' THEN TRY_CAST(b ->> '$.due_at' AS TIMESTAMPTZ) END AS due_at,
         CASE WHEN json_type(b, '$.max_score') IS NULL THEN 100::DECIMAL(18,4)
              WHEN json_type(b, '$.max_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (json_type(b, '$.max_score') = 'VARCHAR' AND regexp_full_match(b ->> '$.max_score', '-?[0-9]+(\.[0-9]+)?'))
                THEN TRY_CAST(TRY_CAST(b ->> '$.max_score' AS DECIMAL(38,10)) AS DECIMAL(18,4)) END AS max_score
  FROM r WHERE b IS NOT NULL)
SELECT seq, title, CASE WHEN rid IN (SELECT id FROM roadmaps) THEN rid END AS roadmap_id, due_at, max_score,
       true AS published, received_at AS created_at
FROM t WHERE title IS NOT NULL AND trim(title) <> ''
