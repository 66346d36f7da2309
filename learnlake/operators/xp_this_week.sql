-- XP from as_of minus 7 days on (no upper bound) per user with events; 0 when none recent.
WITH ledger AS (SELECT DISTINCT id, student_id, amount, created_at FROM xp_events)
SELECT student_id,
       coalesce(sum(amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' - INTERVAL 7 DAY), 0)::BIGINT
         AS xp_this_week
FROM ledger GROUP BY student_id
