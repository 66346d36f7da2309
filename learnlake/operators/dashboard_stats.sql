-- Per profile: XP figures, rank among XP holders, pending work and the shared session figures.
WITH ledger AS (SELECT DISTINCT id, student_id, amount, created_at FROM xp_events),
figs AS (
  SELECT student_id, sum(amount)::BIGINT AS total_xp,
         coalesce(sum(amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' - INTERVAL 7 DAY), 0)::BIGINT
           AS xp_this_week
  FROM ledger GROUP BY student_id),
ranked AS (SELECT *, (rank() OVER (ORDER BY total_xp DESC))::BIGINT AS rank FROM figs),
pend AS (SELECT student_id, count(*)::BIGINT AS n FROM assignment_submissions WHERE status = 'pending' GROUP BY student_id),
up AS (SELECT * FROM live_sessions WHERE starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'),
nxt AS (SELECT title, instructor_name, starts_at FROM up ORDER BY starts_at, id LIMIT 1),
cnt AS (SELECT count(*)::BIGINT AS n FROM up)
SELECT p.id AS student_id, coalesce(r.total_xp, 0)::BIGINT AS total_xp, coalesce(r.xp_this_week, 0)::BIGINT AS xp_this_week,
       r.rank, coalesce(pend.n, 0)::BIGINT AS pending_assignments, (SELECT n FROM cnt) AS upcoming_sessions,
       (SELECT title FROM nxt) AS next_session_title, (SELECT instructor_name FROM nxt) AS next_session_instructor,
       (SELECT starts_at FROM nxt) AS next_session_starts_at
FROM profiles p LEFT JOIN ranked r ON r.student_id = p.id LEFT JOIN pend ON pend.student_id = p.id
