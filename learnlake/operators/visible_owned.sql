-- Every row each profile owns, one row per row id.
WITH v AS (SELECT id FROM profiles)
SELECT id AS viewer_id, 'profiles' AS table_name, id AS row_id FROM profiles
UNION ALL SELECT student_id, 'enrollments', id FROM enrollments WHERE student_id IN (SELECT id FROM v)
UNION ALL SELECT student_id, 'assignment_submissions', id FROM assignment_submissions WHERE student_id IN (SELECT id FROM v)
UNION ALL SELECT DISTINCT student_id, 'xp_events', id FROM xp_events WHERE student_id IN (SELECT id FROM v)
UNION ALL SELECT student_id, 'recognition_letters', id FROM recognition_letters WHERE student_id IN (SELECT id FROM v)
UNION ALL SELECT student_id, 'subscriptions', id FROM subscriptions WHERE student_id IN (SELECT id FROM v)
