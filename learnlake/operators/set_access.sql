-- Admin role changes and staff block requests; last accepted value per column wins.
WITH r AS (
  SELECT q.seq, q.received_at, q.action, TRY_CAST(NULLIF(regexp_extract(q.path, '([0-9]+)', 1), '') AS BIGINT) AS id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles a ON a.id = q.actor_id
  WHERE NOT a.blocked AND ((q.action = 'set_role' AND a.role = 'admin')
                           OR (q.action = 'set_blocked' AND a.role IN ('instructor', 'admin')))),
t AS (
  SELECT seq, received_at, id,
         CASE WHEN action = 'set_role' AND json_type(b, '$.role') = 'VARCHAR' THEN b ->> '$.role' END AS role,
         CASE WHEN action = 'set_blocked' AND json_type(b, '$.blocked') = 'BOOLEAN' THEN (b ->> '$.blocked')::BOOLEAN END AS blocked,
         action
  FROM r WHERE b IS NOT NULL),
ok AS (SELECT * FROM t WHERE id IN (SELECT id FROM profiles)
       AND ((action = 'set_role' AND role IN ('student', 'instructor', 'admin')) OR (action = 'set_blocked' AND blocked IS NOT NULL))),
agg AS (SELECT id, arg_max_null(role, seq) FILTER (WHERE role IS NOT NULL) AS role,
               arg_max_null(blocked, seq) FILTER (WHERE blocked IS NOT NULL) AS blocked, arg_max_null(received_at, seq) AS updated_at
        FROM ok GROUP BY id)
SELECT p.id, coalesce(agg.role, p.role) AS role, coalesce(agg.blocked, p.blocked) AS blocked, agg.updated_at
FROM agg JOIN profiles p ON p.id = agg.id
