-- Signups without a profile: name and phone from the metadata, and whether the phone was free.
WITH s AS (
  SELECT u.id, u.created_at,
         CASE WHEN json_valid(u.raw_user_meta_data)
                   AND json_type(CASE WHEN json_valid(u.raw_user_meta_data) THEN u.raw_user_meta_data END) = 'OBJECT'
              THEN u.raw_user_meta_data END AS m
  FROM auth_users u WHERE u.id NOT IN (SELECT id FROM profiles)),
t AS (
  SELECT id, created_at,
         CASE WHEN json_type(m, '$.full_name') = 'VARCHAR' THEN m ->> '$.full_name' ELSE '' END AS full_name,
         CASE WHEN json_type(m, '$.phone') = 'VARCHAR' THEN m ->> '$.phone' END AS phone
  FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY created_at, id) AS n FROM t)
SELECT id, full_name, phone,
       CASE WHEN phone IS NOT NULL AND (n > 1 OR phone IN (SELECT phone FROM profiles WHERE phone IS NOT NULL))
            THEN 'rejected' ELSE 'created' END AS outcome
FROM k
