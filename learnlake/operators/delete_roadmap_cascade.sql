-- Rows removed and references nulled when the unpublished roadmaps are deleted.
WITH d AS (SELECT id FROM roadmaps WHERE NOT published),
de AS (SELECT id FROM enrollments WHERE roadmap_id IN (SELECT id FROM d)),
da AS (SELECT id FROM assignments WHERE roadmap_id IN (SELECT id FROM d))
SELECT 'roadmaps' AS table_name, (SELECT count(*) FROM d)::BIGINT AS deleted, 0::BIGINT AS nulled
UNION ALL SELECT 'enrollments', (SELECT count(*) FROM de), 0
UNION ALL SELECT 'module_progress', (SELECT count(*) FROM module_progress WHERE enrollment_id IN (SELECT id FROM de)), 0
UNION ALL SELECT 'assignments', (SELECT count(*) FROM da), 0
UNION ALL SELECT 'assignment_submissions', (SELECT count(*) FROM assignment_submissions WHERE assignment_id IN (SELECT id FROM da)), 0
UNION ALL SELECT 'live_sessions', 0, (SELECT count(*) FROM live_sessions WHERE roadmap_id IN (SELECT id FROM d))
UNION ALL SELECT 'recognition_letters', 0, (SELECT count(*) FROM recognition_letters WHERE roadmap_id IN (SELECT id FROM d))
