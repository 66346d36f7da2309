-- Rows read per raw table, repeats included.
SELECT 'profiles' AS table_name, count(*)::BIGINT AS rows FROM profiles
UNION ALL SELECT 'auth_users', count(*) FROM auth_users
UNION ALL SELECT 'roadmaps', count(*) FROM roadmaps
UNION ALL SELECT 'assignments', count(*) FROM assignments
UNION ALL SELECT 'live_sessions', count(*) FROM live_sessions
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'module_progress', count(*) FROM module_progress
UNION ALL SELECT 'assignment_submissions', count(*) FROM assignment_submissions
UNION ALL SELECT 'xp_events', count(*) FROM xp_events
UNION ALL SELECT 'recognition_letters', count(*) FROM recognition_letters
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'api_requests', count(*) FROM api_requests
