-- Reach, progress, results, open grading and certificates of every roadmap.
WITH done AS (SELECT enrollment_id, count(*) AS n FROM module_progress WHERE status = 'completed' GROUP BY 1),
p AS (
  SELECT e.roadmap_id, CASE WHEN r.total_modules > 0 THEN round(100.0 * coalesce(n, 0) / r.total_modules) ELSE 0 END AS pct
  FROM enrollments e JOIN roadmaps r ON r.id = e.roadmap_id LEFT JOIN done ON done.enrollment_id = e.id),
reach AS (SELECT roadmap_id, count(*) AS enrolled, avg(pct) AS pct, count(*) FILTER (WHERE pct >= 100) AS completed FROM p GROUP BY 1),
work AS (
  SELECT a.roadmap_id, count(*) FILTER (WHERE s.status = 'submitted') AS waiting,
         avg(100 * s.score::DOUBLE / a.max_score::DOUBLE) FILTER (WHERE s.status = 'graded' AND a.max_score > 0) AS pct
  FROM assignment_submissions s JOIN assignments a ON a.id = s.assignment_id GROUP BY 1),
tests AS (
  SELECT a.roadmap_id, avg(100 * s.score::DOUBLE / a.total_marks::DOUBLE) FILTER (WHERE s.status = 'attempted' AND a.total_marks > 0) AS pct
  FROM assessment_results s JOIN assessments a ON a.id = s.assessment_id GROUP BY 1),
certs AS (SELECT roadmap_id, count(DISTINCT student_id) AS n FROM recognition_letters GROUP BY 1)
SELECT r.id AS roadmap_id, coalesce(enrolled, 0) AS enrolled, reach.pct AS avg_progress_pct, coalesce(completed, 0) AS completed,
       coalesce(waiting, 0) AS awaiting_grading, work.pct AS avg_assignment_pct, tests.pct AS avg_assessment_pct, coalesce(certs.n, 0) AS certified
FROM roadmaps r LEFT JOIN reach ON reach.roadmap_id = r.id LEFT JOIN work ON work.roadmap_id = r.id
LEFT JOIN tests ON tests.roadmap_id = r.id LEFT JOIN certs ON certs.roadmap_id = r.id
