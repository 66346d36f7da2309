-- Every profile with its sign-in email, by name then id.
SELECT p.id, p.full_name, u.email, p.phone, p.role, p.blocked, p.member_since,
       (row_number() OVER (ORDER BY p.full_name COLLATE "binary", p.id))::INT AS position
FROM profiles p LEFT JOIN auth_users u ON u.id = p.id
