-- Staff XP awards that pass authorization and the amount rules.
WITH r AS (
  SELECT q.seq, q.received_at, q.actor_id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q WHERE q.action = 'award_xp'),
auth AS (SELECT r.* FROM r JOIN profiles p ON p.id = r.actor_id WHERE NOT p.blocked AND p.role IN ('instructor', 'admin')
         AND r.b IS NOT NULL),
n AS (
  SELECT seq, received_at, b,
    CASE WHEN json_type(b, '$.student_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(b, '$.student_id') = 'VARCHAR' AND regexp_full_match(b ->> '$.student_id', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(b ->> '$.student_id' AS DECIMAL(38,10)) END AS sid_n,
    CASE WHEN json_type(b, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(b, '$.amount') = 'VARCHAR' AND regexp_full_match(b ->> '$.amount', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(b ->> '$.amount' AS DECIMAL(38,10)) END AS amt_n,
    CASE WHEN json_type(b, '$.reason') = 'VARCHAR' THEN b ->> '$.reason' ELSE '' END AS reason
  FROM auth),
t AS (
  SELECT seq, received_at, reason,
         CASE WHEN sid_n = floor(sid_n) THEN TRY_CAST(sid_n AS BIGINT) END AS student_id,
         CASE WHEN amt_n = floor(amt_n) THEN TRY_CAST(amt_n AS INT) END AS amount
  FROM n)
SELECT seq, student_id, amount, reason, received_at AS created_at
FROM t WHERE student_id IN (SELECT id FROM profiles) AND amount IS NOT NULL AND amount <> 0
