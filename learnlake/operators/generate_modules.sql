-- Placeholder modules 1..total_modules per roadmap.
SELECT r.id AS roadmap_id, g.position::INT AS position, 'Module ' || g.position::VARCHAR AS title
FROM roadmaps r, LATERAL (SELECT unnest(range(1, r.total_modules + 1)) AS position) g
WHERE r.total_modules > 0
