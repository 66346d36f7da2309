-- Published assignments a student has neither submitted nor had graded.
SELECT p.id AS student_id, a.id AS assignment_id, a.title, a.due_at
FROM profiles p CROSS JOIN assignments a
WHERE p.role = 'student' AND a.published
  AND NOT EXISTS (SELECT 1 FROM assignment_submissions s WHERE s.student_id = p.id AND s.assignment_id = a.id
                  AND s.status IN ('submitted', 'graded'))
