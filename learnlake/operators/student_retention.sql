-- Students who joined in a month, and how many of them were active in each month since.
WITH joined AS (
  SELECT DISTINCT id AS student_id, date_trunc('month', timezone('UTC', created_at))::DATE AS joined_month FROM profiles
  WHERE role = 'student' AND created_at < TIMESTAMPTZ '2025-11-01 00:00:00+00'),
active AS (
  SELECT student_id, created_at AS moment FROM xp_events
  UNION ALL SELECT student_id, submitted_at FROM assignment_submissions
  UNION ALL SELECT student_id, attempted_at FROM assessment_results),
months AS (SELECT DISTINCT student_id, date_trunc('month', timezone('UTC', moment))::DATE AS month FROM active WHERE moment < TIMESTAMPTZ '2025-11-01 00:00:00+00'),
cohorts AS (SELECT joined_month, count(*)::BIGINT AS students FROM joined GROUP BY 1),
grid AS (SELECT joined_month, students, unnest(range(0, date_diff('month', joined_month, DATE '2025-11-01')))::INT AS months_since FROM cohorts)
SELECT joined_month, months_since, students,
       (SELECT count(*) FROM joined j JOIN months m USING (student_id)
        WHERE j.joined_month = g.joined_month AND date_diff('month', j.joined_month, m.month) = g.months_since)::BIGINT AS active
FROM grid g
