-- Module progress rows, visible to the student who owns the enrollment.
SELECT e.student_id AS viewer_id, m.id AS progress_id, m.status
FROM module_progress m JOIN enrollments e ON e.id = m.enrollment_id
