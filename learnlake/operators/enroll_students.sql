-- New enrollments from client requests, once per student and roadmap.
WITH r AS (
  SELECT q.seq, q.received_at, q.actor_id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles p ON p.id = q.actor_id WHERE q.action = 'enroll' AND NOT p.blocked),
t AS (SELECT seq, received_at, actor_id AS student_id,
             CASE WHEN json_type(b, '$.roadmap_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.roadmap_id')::BIGINT END AS roadmap_id
      FROM r WHERE b IS NOT NULL),
f AS (SELECT student_id, roadmap_id, arg_min(received_at, seq) AS enrolled_at FROM t
      WHERE roadmap_id IN (SELECT id FROM roadmaps) GROUP BY 1, 2)
SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = f.student_id AND e.roadmap_id = f.roadmap_id)
