-- Final state of each (assignment, student) touched by an accepted client submission.
WITH r AS (
  SELECT q.seq, q.received_at, q.actor_id AS student_id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles a ON a.id = q.actor_id WHERE q.action = 'submit_assignment' AND NOT a.blocked),
t AS (
  SELECT seq, received_at, student_id,
         CASE WHEN json_type(b, '$.assignment_id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.assignment_id')::BIGINT END
           AS assignment_id,
         CASE WHEN json_type(b, '$.content') = 'VARCHAR' THEN b ->> '$.content' END AS content,
         json_type(b, '$.file_url') IS NOT NULL AS f_p,
         CASE WHEN json_type(b, '$.file_url') = 'VARCHAR' THEN b ->> '$.file_url' END AS file_url
  FROM r WHERE b IS NOT NULL),
ok AS (
  SELECT t.* FROM t
  WHERE t.assignment_id IN (SELECT id FROM assignments)
    AND NOT EXISTS (SELECT 1 FROM assignment_submissions s WHERE s.assignment_id = t.assignment_id
                    AND s.student_id = t.student_id AND s.status = 'graded')
    AND ((t.content IS NOT NULL AND t.content <> '') OR t.file_url IS NOT NULL)),
agg AS (SELECT assignment_id, student_id, arg_max_null(content, seq) AS content, arg_max_null(received_at, seq) AS submitted_at,
               bool_or(f_p) AS f_any, arg_max_null(file_url, seq) FILTER (WHERE f_p) AS file_url
        FROM ok GROUP BY 1, 2)
SELECT agg.assignment_id, agg.student_id, 'submitted' AS status, agg.content,
       CASE WHEN agg.f_any THEN agg.file_url ELSE s.file_url END AS file_url, agg.submitted_at, s.score
FROM agg LEFT JOIN assignment_submissions s ON s.assignment_id = agg.assignment_id AND s.student_id = agg.student_id
