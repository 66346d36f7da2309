-- Signed XP sum and distinct event count per user with at least one event, each event id once.
WITH ledger AS (SELECT DISTINCT id, student_id, amount FROM xp_events)
SELECT student_id, sum(amount)::BIGINT AS total_xp, count(*)::BIGINT AS event_count FROM ledger GROUP BY student_id
