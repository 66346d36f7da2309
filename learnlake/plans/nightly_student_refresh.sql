-- Rows of the three page tables of the nightly snapshot.
SELECT 'dashboard_stats' AS table_name, (SELECT count(*) FROM profiles)::BIGINT AS rows
UNION ALL SELECT 'roadmap_progress', (SELECT count(*) FROM enrollments e JOIN roadmaps r ON r.id = e.roadmap_id)
UNION ALL SELECT 'assignment_board', (SELECT count(*) FROM profiles WHERE role = 'student')
                                     * (SELECT count(*) FROM assignments WHERE published)
