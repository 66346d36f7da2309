-- Each published roadmap for each student with progress or a not-enrolled flag.
WITH done AS (SELECT enrollment_id, count(*) AS n FROM module_progress WHERE status = 'completed' GROUP BY 1),
enr AS (SELECT e.student_id, e.roadmap_id, sum(coalesce(d.n, 0)) AS n FROM enrollments e
        LEFT JOIN done d ON d.enrollment_id = e.id GROUP BY 1, 2),
cat AS (SELECT id AS roadmap_id, slug, title, track_label, total_modules,
               (row_number() OVER (ORDER BY title COLLATE "binary", id))::INT AS position FROM roadmaps WHERE published)
SELECT p.id AS student_id, c.roadmap_id, c.slug, c.title, c.track_label, c.total_modules,
       (e.student_id IS NOT NULL) AS enrolled, coalesce(e.n, 0)::INT AS completed_modules,
       (CASE WHEN e.student_id IS NOT NULL AND c.total_modules > 0
             THEN (200 * coalesce(e.n, 0) + c.total_modules) // (2 * c.total_modules) ELSE 0 END)::INT AS progress_pct,
       c.position
FROM profiles p CROSS JOIN cat c LEFT JOIN enr e ON e.student_id = p.id AND e.roadmap_id = c.roadmap_id
WHERE p.role = 'student'
