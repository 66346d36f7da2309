-- Per profile: classes, XP, certificate flag, verification, plan and renewal.
WITH ledger AS (SELECT DISTINCT id, student_id, amount FROM xp_events),
totals AS (SELECT student_id, sum(amount)::BIGINT AS total_xp FROM ledger GROUP BY student_id),
classes AS (SELECT e.student_id, count(*)::BIGINT AS n FROM enrollments e JOIN roadmaps r ON r.id = e.roadmap_id GROUP BY 1),
certs AS (SELECT DISTINCT student_id FROM recognition_letters),
subs AS (SELECT student_id, bool_or(plan = 'pro') AS pro, max(CASE WHEN plan = 'pro' THEN renews_at END) AS renews_at
         FROM subscriptions GROUP BY student_id)
SELECT p.id AS student_id, coalesce(c.n, 0)::BIGINT AS classes, coalesce(t.total_xp, 0)::BIGINT AS total_xp,
       (CASE WHEN ce.student_id IS NULL THEN 0 ELSE 1 END)::INT AS certificates,
       (u.email_confirmed_at IS NOT NULL) AS email_verified, p.phone_verified,
       CASE WHEN coalesce(s.pro, false) THEN 'Pro' ELSE 'Free' END AS plan,
       CASE WHEN coalesce(s.pro, false) THEN s.renews_at END AS renews_on,
       substr(p.id::VARCHAR, 1, 8) AS short_id
FROM profiles p LEFT JOIN classes c ON c.student_id = p.id LEFT JOIN totals t ON t.student_id = p.id
LEFT JOIN certs ce ON ce.student_id = p.id LEFT JOIN auth_users u ON u.id = p.id LEFT JOIN subs s ON s.student_id = p.id
