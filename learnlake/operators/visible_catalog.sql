-- Catalog rows a student may see.
SELECT 'roadmaps' AS catalog, id, title FROM roadmaps WHERE published
UNION ALL SELECT 'assignments', id, title FROM assignments WHERE published
UNION ALL SELECT 'live_sessions', id, title FROM live_sessions
