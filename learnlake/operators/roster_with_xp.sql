-- Every profile with total XP, newest members first.
WITH ledger AS (SELECT DISTINCT id, student_id, amount FROM xp_events),
totals AS (SELECT student_id, sum(amount)::BIGINT AS total_xp FROM ledger GROUP BY student_id)
SELECT p.id AS student_id,
       CASE WHEN p.full_name IS NULL OR p.full_name = '' THEN 'Unnamed' ELSE p.full_name END AS display_name,
       p.role, p.blocked, p.member_since, coalesce(t.total_xp, 0)::BIGINT AS total_xp,
       (row_number() OVER (ORDER BY p.member_since DESC, p.id))::INT AS position
FROM profiles p LEFT JOIN totals t ON t.student_id = p.id
