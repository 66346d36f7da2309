-- The XP feed with each event id once.
SELECT DISTINCT id, student_id, amount, reason, created_at FROM xp_events
