-- Per enrollment of a known roadmap: course details, completed modules and percent.
WITH done AS (SELECT enrollment_id, count(*) AS n FROM module_progress WHERE status = 'completed' GROUP BY 1)
SELECT e.id AS enrollment_id, e.student_id, e.roadmap_id, r.slug, r.title, r.track_label, r.icon, r.total_modules,
       coalesce(d.n, 0)::INT AS completed_modules,
       (CASE WHEN r.total_modules > 0 THEN (200 * coalesce(d.n, 0) + r.total_modules) // (2 * r.total_modules) ELSE 0 END)::INT
         AS progress_pct
FROM enrollments e JOIN roadmaps r ON r.id = e.roadmap_id LEFT JOIN done d ON d.enrollment_id = e.id
