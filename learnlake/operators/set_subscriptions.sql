-- Staff plan changes as keyed partial updates; final state per touched student.
WITH r AS (
  SELECT q.seq, q.received_at, TRY_CAST(NULLIF(regexp_extract(q.path, '([0-9]+)', 1), '') AS BIGINT) AS student_id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles a ON a.id = q.actor_id
  WHERE q.action = 'set_subscription' AND NOT a.blocked AND a.role IN ('instructor', 'admin')),
t AS (
  SELECT seq, received_at, student_id,
         CASE WHEN json_type(b, '$.plan') = 'VARCHAR' THEN b ->> '$.plan' END AS plan,
         CASE WHEN json_type(b, '$.status') IS NULL THEN 'active'
              WHEN json_type(b, '$.status') = 'VARCHAR' THEN b ->> '$.status' END AS status,
         json_type(b, '$.renews_at') IS NOT NULL AS renews_present,
         CASE WHEN json_type(b, '$.renews_at') = 'VARCHAR' THEN TRY_CAST(b ->> '$.renews_at' AS DATE) END AS renews_at
  FROM r WHERE b IS NOT NULL),
ok AS (SELECT * FROM t WHERE student_id IS NOT NULL AND plan IN ('free', 'pro')
       AND status IN ('active', 'cancelled', 'past_due')),
agg AS (SELECT student_id, arg_max_null(plan, seq) AS plan, arg_max_null(status, seq) AS status,
               bool_or(renews_present) AS any_renews, arg_max_null(renews_at, seq) FILTER (WHERE renews_present) AS renews_at
        FROM ok GROUP BY student_id)
SELECT agg.student_id, agg.plan, agg.status, CASE WHEN agg.any_renews THEN agg.renews_at ELSE s.renews_at END AS renews_at
FROM agg LEFT JOIN subscriptions s ON s.student_id = agg.student_id
