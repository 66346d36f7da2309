-- Rank by total XP among everyone with an event, staff included.
WITH ledger AS (SELECT DISTINCT id, student_id, amount FROM xp_events),
totals AS (SELECT student_id, sum(amount)::BIGINT AS total_xp FROM ledger GROUP BY student_id)
SELECT student_id, total_xp, (rank() OVER (ORDER BY total_xp DESC))::BIGINT AS rank FROM totals
