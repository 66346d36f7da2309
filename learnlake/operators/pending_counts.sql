-- Stored submissions with status exactly 'pending', per profile.
SELECT p.id AS student_id, count(s.id)::BIGINT AS pending_count
FROM profiles p LEFT JOIN assignment_submissions s ON s.student_id = p.id AND s.status = 'pending'
GROUP BY p.id
