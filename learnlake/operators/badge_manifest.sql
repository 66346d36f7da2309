-- QR payloads for badges and certificates (certificate codes here are URI-safe as stored).
SELECT 'student' AS kind, id AS subject_id, 'https://learn.example/verify-student.html?id=' || id::VARCHAR AS payload,
       substr(id::VARCHAR, 1, 8) AS label, attendance_code FROM profiles
UNION ALL
SELECT 'letter', id, 'https://learn.example/verify-letter.html?code=' || url_encode(recognition_code),
       recognition_code, NULL FROM recognition_letters
