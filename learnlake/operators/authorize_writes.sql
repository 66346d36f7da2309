-- Row-ownership check for client writes.
WITH r AS (
  SELECT seq, action, actor_id, path,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
  FROM api_requests
  WHERE action IN ('update_profile', 'submit_assignment', 'rsvp', 'enroll', 'set_module_status') AND actor_id IS NOT NULL),
t AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(path, '([0-9]+)', 1), '') AS BIGINT) AS target_id,
    CASE WHEN json_type(b, '$.assignment_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.assignment_id')::BIGINT END AS aid,
    CASE WHEN json_type(b, '$.roadmap_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.roadmap_id')::BIGINT END AS rid,
    CASE WHEN json_type(b, '$.session_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.session_id')::BIGINT END AS sid
  FROM r),
v AS (
  SELECT seq,
    CASE WHEN b IS NULL THEN 'bad body'
         WHEN action = 'update_profile' THEN CASE WHEN target_id = actor_id THEN 'ok' ELSE 'not owner' END
         WHEN action = 'submit_assignment' THEN
           CASE WHEN aid IS NULL THEN 'bad body'
                WHEN EXISTS (SELECT 1 FROM assignment_submissions s WHERE s.assignment_id = aid AND s.student_id = actor_id
                             AND s.status = 'graded') THEN 'graded' ELSE 'ok' END
         WHEN action = 'set_module_status' THEN
           CASE WHEN rid IS NULL THEN 'bad body'
                WHEN EXISTS (SELECT 1 FROM enrollments e WHERE e.roadmap_id = rid AND e.student_id = actor_id) THEN 'ok'
                ELSE 'no enrollment' END
         WHEN action = 'rsvp' THEN CASE WHEN sid IS NULL THEN 'bad body' ELSE 'ok' END
         ELSE CASE WHEN rid IS NULL THEN 'bad body' ELSE 'ok' END END AS reason
  FROM t)
SELECT seq, reason = 'ok' AS accepted, reason FROM v
