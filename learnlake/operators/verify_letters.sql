-- Public certificate checks: exact code match, public fields only.
WITH r AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE action = 'verify_letter'),
c AS (SELECT seq, b ->> '$.code' AS code FROM r WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.code') = 'VARCHAR')
SELECT c.seq, c.code, (l.id IS NOT NULL) AS valid, l.duration_label, l.completed_on, l.director_name, l.issued_at,
       p.full_name AS student_name, rm.title AS roadmap_title
FROM c LEFT JOIN recognition_letters l ON l.recognition_code = c.code
LEFT JOIN profiles p ON p.id = l.student_id LEFT JOIN roadmaps rm ON rm.id = l.roadmap_id
