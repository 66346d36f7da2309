-- Each published assignment for each student with status, score, feedback, due label and subtitle.
WITH a AS (
  SELECT a.id AS assignment_id, a.due_at, r.title AS roadmap_title,
         CASE WHEN a.due_at IS NULL THEN '—'
              ELSE CASE
                WHEN d > 1 THEN 'Due in ' || d::VARCHAR || ' days'
                WHEN d = 1 THEN 'Due tomorrow'
                WHEN d = 0 THEN 'Due today'
                ELSE 'Was due ' || strftime(timezone('UTC', a.due_at), '%d %b %Y') END
         END AS due_label
  FROM (SELECT *, floor((epoch_us(due_at) - epoch_us(TIMESTAMPTZ '2025-11-01 00:00:00+00') + 43200000000) / 86400000000)::BIGINT AS d
        FROM assignments) a
  LEFT JOIN roadmaps r ON r.id = a.roadmap_id AND r.published
  WHERE a.published),
b AS (
  SELECT p.id AS student_id, a.*, coalesce(s.status, 'pending') AS status, s.score AS raw_score, s.feedback AS raw_feedback,
         s.submitted_at
  FROM profiles p CROSS JOIN a LEFT JOIN assignment_submissions s ON s.student_id = p.id AND s.assignment_id = a.assignment_id
  WHERE p.role = 'student')
SELECT student_id, assignment_id, status, status <> 'graded' AS can_submit,
       CASE WHEN status = 'graded' THEN raw_score END AS score,
       CASE WHEN status = 'graded' THEN raw_feedback END AS feedback,
       roadmap_title, due_label,
       coalesce(roadmap_title, '') || ' · ' ||
       CASE WHEN status = 'graded' THEN 'Graded — ' ||
              coalesce(regexp_replace(regexp_replace(raw_score::VARCHAR, '(\.[0-9]*?)0+$', '\1'), '\.$', ''), '—') || '%'
            WHEN status = 'submitted' THEN 'Submitted ' || coalesce(strftime(timezone('UTC', submitted_at), '%d %b %Y'), '—')
            ELSE due_label END AS subtitle
FROM b
