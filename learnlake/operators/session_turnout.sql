-- RSVPs against check-ins of every session that has started.
WITH rsvps AS (
  WITH r AS (
    SELECT q.seq, q.received_at, q.actor_id,
           CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
    FROM api_requests q JOIN profiles p ON p.id = q.actor_id WHERE q.action = 'rsvp' AND NOT p.blocked),
  t AS (
    SELECT seq, received_at, actor_id AS student_id,
           CASE WHEN json_type(b, '$.session_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.session_id')::BIGINT END AS session_id,
           CASE WHEN json_type(b, '$.status') = 'VARCHAR' THEN b ->> '$.status' END AS status
    FROM r WHERE b IS NOT NULL)
  SELECT session_id, student_id, arg_max(status, seq) AS status, arg_min(received_at, seq) AS created_at
  FROM t WHERE session_id IN (SELECT id FROM live_sessions) AND status IN ('interested', 'attending', 'attended')
  GROUP BY session_id, student_id),
attendance AS (
  WITH r AS (
    SELECT seq, received_at,
           CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
    FROM api_requests WHERE action = 'mark_attendance'),
  s AS (
    SELECT seq, received_at,
           CASE WHEN json_type(b, '$.session_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.session_id')::BIGINT END AS session_id,
           CASE WHEN json_type(b, '$.code') = 'VARCHAR' THEN b ->> '$.code' END AS code
    FROM r WHERE b IS NOT NULL)
  SELECT s.session_id, p.id AS student_id, p.full_name, min(s.received_at) AS checked_in_at
  FROM s JOIN profiles p ON p.attendance_code = s.code
  WHERE s.session_id IN (SELECT id FROM live_sessions)
  GROUP BY s.session_id, p.id, p.full_name),
met AS (
  SELECT session_id, r.student_id IS NOT NULL AS said, a.student_id IS NOT NULL AS came
  FROM rsvps r FULL JOIN (SELECT DISTINCT session_id, student_id FROM attendance) a USING (session_id, student_id))
SELECT s.id AS session_id, count(*) FILTER (WHERE said)::BIGINT AS rsvps, count(*) FILTER (WHERE came)::BIGINT AS checked_in,
       count(*) FILTER (WHERE said AND NOT came)::BIGINT AS no_shows, count(*) FILTER (WHERE came AND NOT said)::BIGINT AS walk_ins
FROM live_sessions s LEFT JOIN met ON met.session_id = s.id
WHERE s.starts_at < TIMESTAMPTZ '2025-11-01 00:00:00+00' GROUP BY s.id
