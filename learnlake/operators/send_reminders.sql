-- Who is reminded of what is due in the next two days, and where.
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
people AS (SELECT * FROM profiles WHERE role = 'student' AND NOT blocked),
due AS (SELECT id, due_at FROM assignments WHERE published AND due_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND due_at < TIMESTAMPTZ '2025-11-03 00:00:00+00'),
items AS (
  SELECT p.id AS student_id, 'assignment' AS kind, d.id AS item_id, d.due_at AS happens_at FROM people p CROSS JOIN due d
  WHERE NOT EXISTS (SELECT 1 FROM assignment_submissions s WHERE s.student_id = p.id AND s.assignment_id = d.id AND s.status IN ('submitted', 'graded'))
  UNION ALL
  SELECT r.student_id, 'session', l.id, l.starts_at FROM rsvps r JOIN live_sessions l ON l.id = r.session_id
  WHERE l.starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND l.starts_at < TIMESTAMPTZ '2025-11-03 00:00:00+00'),
sent AS (
  SELECT i.*, 'email' AS channel, u.email AS address FROM items i JOIN people p ON p.id = i.student_id JOIN auth_users u ON u.id = p.id
  WHERE p.reminder_pref IN ('Email + WhatsApp', 'Email only')
  UNION ALL
  SELECT i.*, 'whatsapp', p.phone FROM items i JOIN people p ON p.id = i.student_id WHERE p.reminder_pref = 'Email + WhatsApp')
SELECT student_id, kind, item_id, channel, address, happens_at FROM sent WHERE address <> ''
