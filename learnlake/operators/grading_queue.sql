-- Submissions with the student's name, numbered per assignment newest first.
SELECT s.id AS submission_id, s.assignment_id, s.student_id,
       CASE WHEN p.id IS NULL THEN NULL WHEN p.full_name IS NULL OR p.full_name = '' THEN 'Unnamed' ELSE p.full_name END
         AS student_name,
       s.status, s.submitted_at, s.score, s.feedback, s.file_url,
       (row_number() OVER (PARTITION BY s.assignment_id ORDER BY s.submitted_at DESC NULLS LAST, s.id))::INT AS position
FROM assignment_submissions s LEFT JOIN profiles p ON p.id = s.student_id
