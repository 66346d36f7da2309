-- Position of every row in each listing, ties broken by id.
SELECT 'roadmaps' AS listing, id, row_number() OVER (ORDER BY title COLLATE "binary", id)::BIGINT AS position FROM roadmaps
UNION ALL SELECT 'assignments', id, row_number() OVER (ORDER BY due_at ASC NULLS LAST, id) FROM assignments
UNION ALL SELECT 'sessions_student', id, row_number() OVER (ORDER BY starts_at, id) FROM live_sessions
UNION ALL SELECT 'sessions_staff', id, row_number() OVER (ORDER BY starts_at DESC, id) FROM live_sessions
UNION ALL SELECT 'letters', id, row_number() OVER (ORDER BY issued_at DESC, id) FROM recognition_letters
UNION ALL SELECT 'profiles_api', id, row_number() OVER (ORDER BY full_name COLLATE "binary", id) FROM profiles
UNION ALL SELECT 'profiles_console', id, row_number() OVER (ORDER BY member_since DESC, id) FROM profiles
