-- Default free, active subscriptions for profiles without one.
SELECT p.id AS student_id, 'free' AS plan, 'active' AS status, NULL::DATE AS renews_at
FROM profiles p WHERE p.id NOT IN (SELECT student_id FROM subscriptions)
