-- Each student's newest letter with the title students may see.
WITH l AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY issued_at DESC, id DESC) AS k
           FROM recognition_letters)
SELECT l.student_id, l.id AS letter_id, l.recognition_code, r.title AS roadmap_title, l.completed_on, l.issued_at
FROM l LEFT JOIN roadmaps r ON r.id = l.roadmap_id AND r.published WHERE k = 1
