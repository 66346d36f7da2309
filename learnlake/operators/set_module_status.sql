-- Module progress upserts: the last status per enrollment and module.
WITH r AS (
  SELECT q.seq, q.received_at, q.actor_id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles p ON p.id = q.actor_id WHERE q.action = 'set_module_status' AND NOT p.blocked),
t AS (SELECT seq, received_at, actor_id,
             CASE WHEN json_type(b, '$.roadmap_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.roadmap_id')::BIGINT END AS roadmap_id,
             CASE WHEN json_type(b, '$.module_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.module_id')::BIGINT END AS module_id,
             CASE WHEN json_type(b, '$.status') = 'VARCHAR' THEN b ->> '$.status' END AS status
      FROM r WHERE b IS NOT NULL),
ok AS (SELECT t.*, e.id AS enrollment_id FROM t JOIN enrollments e ON e.student_id = t.actor_id AND e.roadmap_id = t.roadmap_id
       WHERE t.module_id IS NOT NULL AND t.status IN ('not_started', 'in_progress', 'completed'))
SELECT enrollment_id, module_id, arg_max(status, seq) AS status, arg_max(received_at, seq) AS updated_at
FROM ok GROUP BY enrollment_id, module_id
