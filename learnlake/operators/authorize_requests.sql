-- HTTP-style verdict per request from the actor's profile and the action's required role.
WITH j AS (
  SELECT r.seq, r.action, r.actor_id, p.id AS pid, p.blocked, p.role
  FROM api_requests r LEFT JOIN profiles p ON p.id = r.actor_id),
v AS (
  SELECT seq,
    CASE WHEN action IN ('verify_letter', 'verify_student', 'payment') THEN 'public'
         WHEN actor_id IS NULL THEN 'no actor'
         WHEN pid IS NULL THEN 'no profile'
         WHEN blocked THEN 'blocked'
         WHEN action = 'set_role' AND role <> 'admin' THEN 'role'
         WHEN action IN ('submit_assignment', 'update_profile', 'rsvp', 'mark_read', 'enroll', 'set_module_status') THEN 'ok'
         WHEN action <> 'set_role' AND role NOT IN ('instructor', 'admin') THEN 'role'
         ELSE 'ok' END AS reason
  FROM j)
SELECT seq,
       (CASE reason WHEN 'public' THEN 200 WHEN 'ok' THEN 200 WHEN 'no actor' THEN 401 WHEN 'no profile' THEN 500 ELSE 403 END)::INT
         AS status,
       reason
FROM v
