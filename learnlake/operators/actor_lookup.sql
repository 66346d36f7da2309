-- Per distinct request actor: profile match, role, block flag and request count.
WITH a AS (SELECT actor_id, count(*)::BIGINT AS requests FROM api_requests WHERE actor_id IS NOT NULL GROUP BY actor_id)
SELECT a.actor_id, (CASE WHEN p.id IS NULL THEN 0 ELSE 1 END)::INT AS matches, p.role, p.blocked, a.requests
FROM a LEFT JOIN profiles p ON p.id = a.actor_id
