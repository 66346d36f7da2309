-- Per session, who checked in and when.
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
GROUP BY s.session_id, p.id, p.full_name
