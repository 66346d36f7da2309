-- Self-service profile edits that pass ownership and column rules; final values per changed profile.
WITH r AS (
  SELECT q.seq, q.received_at, q.actor_id, TRY_CAST(NULLIF(regexp_extract(q.path, '([0-9]+)', 1), '') AS BIGINT) AS id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles a ON a.id = q.actor_id WHERE q.action = 'update_profile' AND NOT a.blocked),
t AS (
  SELECT seq, received_at, actor_id, id, b,
         len(list_filter(json_keys(b), lambda x: x NOT IN ('full_name', 'phone', 'preferred_language', 'time_zone',
                                                           'reminder_pref'))) > 0 AS denied,
         json_type(b, '$.full_name') = 'VARCHAR' AS fn_p, b ->> '$.full_name' AS fn,
         json_type(b, '$.phone') IN ('VARCHAR', 'NULL') AS ph_p,
         CASE WHEN json_type(b, '$.phone') = 'VARCHAR' THEN b ->> '$.phone' END AS ph,
         json_type(b, '$.preferred_language') = 'VARCHAR' AS pl_p, b ->> '$.preferred_language' AS pl,
         json_type(b, '$.time_zone') = 'VARCHAR' AS tz_p, b ->> '$.time_zone' AS tz,
         json_type(b, '$.reminder_pref') IS NOT NULL AS rp_any,
         json_type(b, '$.reminder_pref') = 'VARCHAR' AS rp_p,
         CASE WHEN json_type(b, '$.reminder_pref') = 'VARCHAR' THEN b ->> '$.reminder_pref' END AS rp
  FROM r WHERE b IS NOT NULL),
ok AS (
  SELECT * FROM t
  WHERE id IS NOT NULL AND id = actor_id AND NOT denied
    AND (NOT rp_any OR coalesce(rp IN ('Email + WhatsApp', 'Email only', 'Off'), false))
    AND NOT coalesce(json_type(b, '$.full_name') = 'NULL' OR json_type(b, '$.preferred_language') = 'NULL'
                     OR json_type(b, '$.time_zone') = 'NULL', false)
    AND NOT (coalesce(ph_p, false) AND ph IS NOT NULL
             AND EXISTS (SELECT 1 FROM profiles o WHERE o.phone = t.ph AND o.id <> t.id))),
agg AS (
  SELECT id, arg_max(received_at, seq) AS updated_at,
         bool_or(fn_p) AS fn_any, arg_max_null(fn, seq) FILTER (WHERE fn_p) AS fn,
         bool_or(ph_p) AS ph_any, arg_max_null(ph, seq) FILTER (WHERE ph_p) AS ph,
         bool_or(pl_p) AS pl_any, arg_max_null(pl, seq) FILTER (WHERE pl_p) AS pl,
         bool_or(tz_p) AS tz_any, arg_max_null(tz, seq) FILTER (WHERE tz_p) AS tz,
         bool_or(rp_p) AS rp_any, arg_max_null(rp, seq) FILTER (WHERE rp_p) AS rp
  FROM ok GROUP BY id)
SELECT p.id,
       CASE WHEN coalesce(agg.fn_any, false) THEN agg.fn ELSE p.full_name END AS full_name,
       CASE WHEN coalesce(agg.ph_any, false) THEN agg.ph ELSE p.phone END AS phone,
       CASE WHEN coalesce(agg.pl_any, false) THEN agg.pl ELSE p.preferred_language END AS preferred_language,
       CASE WHEN coalesce(agg.tz_any, false) THEN agg.tz ELSE p.time_zone END AS time_zone,
       CASE WHEN coalesce(agg.rp_any, false) THEN agg.rp ELSE p.reminder_pref END AS reminder_pref,
       agg.updated_at
FROM agg JOIN profiles p ON p.id = agg.id
