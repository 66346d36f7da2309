-- Every letter with student name and course title, newest first.
SELECT l.id AS letter_id, l.student_id, p.full_name AS student_name, r.title AS roadmap_title, l.recognition_code,
       l.duration_label, l.completed_on, l.director_name, l.issued_at,
       (row_number() OVER (ORDER BY l.issued_at DESC, l.id))::INT AS position
FROM recognition_letters l LEFT JOIN profiles p ON p.id = l.student_id LEFT JOIN roadmaps r ON r.id = l.roadmap_id
