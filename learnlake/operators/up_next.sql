-- Per student: the next session and the first open assignment by due date.
WITH nxt AS (SELECT id, title, starts_at, instructor_name FROM live_sessions
             WHERE starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' ORDER BY starts_at, id LIMIT 1),
open AS (
  SELECT p.id AS student_id, a.id AS assignment_id, a.title, a.due_at,
         row_number() OVER (PARTITION BY p.id ORDER BY a.due_at ASC NULLS LAST, a.id) AS k
  FROM profiles p CROSS JOIN assignments a
  WHERE p.role = 'student' AND a.published
    AND NOT EXISTS (SELECT 1 FROM assignment_submissions s WHERE s.student_id = p.id AND s.assignment_id = a.id
                    AND s.status IN ('submitted', 'graded'))),
first AS (SELECT * FROM open WHERE k = 1)
SELECT p.id AS student_id, (SELECT id FROM nxt) AS session_id, (SELECT title FROM nxt) AS session_title,
       (SELECT starts_at FROM nxt) AS session_starts_at,
       (SELECT CASE WHEN instructor_name IS NULL OR instructor_name = '' THEN 'TBA' ELSE instructor_name END FROM nxt)
         AS instructor_label,
       f.assignment_id, f.title AS assignment_title,
       CASE WHEN f.assignment_id IS NULL THEN NULL
            WHEN f.due_at IS NULL THEN '—'
            ELSE CASE
              WHEN d > 1 THEN 'Due in ' || d::VARCHAR || ' days'
              WHEN d = 1 THEN 'Due tomorrow'
              WHEN d = 0 THEN 'Due today'
              ELSE 'Was due ' || strftime(timezone('UTC', f.due_at), '%d %b %Y') END
       END AS due_label
FROM profiles p
LEFT JOIN (SELECT *, floor((epoch_us(due_at) - epoch_us(TIMESTAMPTZ '2025-11-01 00:00:00+00') + 43200000000) / 86400000000)::BIGINT AS d
           FROM first) f ON f.student_id = p.id
WHERE p.role = 'student'
