-- The whole leaderboard, and the dashboard and course progress of its first student.
WITH ledger AS (SELECT DISTINCT id, student_id, amount FROM xp_events),
totals AS (SELECT student_id, sum(amount)::BIGINT AS total_xp FROM ledger GROUP BY student_id),
board AS (
  SELECT p.id, coalesce(t.total_xp, 0)::BIGINT AS total_xp, (rank() OVER (ORDER BY coalesce(t.total_xp, 0) DESC))::BIGINT AS rank
  FROM profiles p LEFT JOIN totals t ON t.student_id = p.id WHERE p.role = 'student'),
leader AS (SELECT id FROM board ORDER BY total_xp DESC, id LIMIT 1),
holders AS (SELECT student_id, total_xp, (rank() OVER (ORDER BY total_xp DESC))::BIGINT AS rank FROM totals),
done AS (SELECT enrollment_id, count(*) AS n FROM module_progress WHERE status = 'completed' GROUP BY 1)
SELECT 'get_leaderboard' AS report, id, total_xp, rank, NULL::INT AS progress_pct FROM board
UNION ALL
SELECT 'get_dashboard_stats', l.id, coalesce(h.total_xp, 0)::BIGINT, h.rank, NULL
FROM leader l JOIN profiles p USING (id) LEFT JOIN holders h ON h.student_id = l.id
UNION ALL
SELECT 'get_my_roadmap_progress', e.roadmap_id, NULL, NULL,
       (CASE WHEN r.total_modules > 0 THEN (200 * coalesce(d.n, 0) + r.total_modules) // (2 * r.total_modules) ELSE 0 END)::INT
FROM leader l JOIN enrollments e ON e.student_id = l.id JOIN roadmaps r ON r.id = e.roadmap_id LEFT JOIN done d ON d.enrollment_id = e.id
