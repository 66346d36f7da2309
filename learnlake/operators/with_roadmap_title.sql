-- Assignments and sessions with the roadmap title as staff and as students (published only) see it.
SELECT 'assignments' AS catalog, a.id, a.roadmap_id, r.title AS staff_title,
       CASE WHEN r.published THEN r.title END AS student_title
FROM assignments a LEFT JOIN roadmaps r ON r.id = a.roadmap_id
UNION ALL
SELECT 'live_sessions', s.id, s.roadmap_id, r.title, CASE WHEN r.published THEN r.title END
FROM live_sessions s LEFT JOIN roadmaps r ON r.id = s.roadmap_id
