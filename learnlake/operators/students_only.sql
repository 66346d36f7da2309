-- Profiles whose role is exactly 'student'.
SELECT id, full_name, blocked FROM profiles WHERE role = 'student'
