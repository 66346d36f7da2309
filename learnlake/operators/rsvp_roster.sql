-- Per session, students whose last RSVP stands, ordered by name then id.
WITH r AS (
  SELECT q.seq, q.received_at, q.actor_id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles p ON p.id = q.actor_id WHERE q.action = 'rsvp' AND NOT p.blocked),
t AS (
  SELECT seq, actor_id AS student_id,
         CASE WHEN json_type(b, '$.session_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.session_id')::BIGINT END AS session_id,
         CASE WHEN json_type(b, '$.status') = 'VARCHAR' THEN b ->> '$.status' END AS status
  FROM r WHERE b IS NOT NULL),
s AS (SELECT session_id, student_id, arg_max(status, seq) AS status FROM t
      WHERE session_id IN (SELECT id FROM live_sessions) AND status IN ('interested', 'attending', 'attended')
      GROUP BY session_id, student_id)
SELECT s.session_id, s.student_id, p.full_name, s.status,
       (row_number() OVER (PARTITION BY s.session_id ORDER BY p.full_name COLLATE "binary", s.student_id))::INT AS position
FROM s LEFT JOIN profiles p ON p.id = s.student_id
