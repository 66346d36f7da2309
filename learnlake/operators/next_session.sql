-- The earliest upcoming session, smaller id on ties; one row of NULLs when none.
WITH nxt AS (SELECT id, title, instructor_name, starts_at FROM live_sessions
             WHERE starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' ORDER BY starts_at, id LIMIT 1)
SELECT (SELECT id FROM nxt) AS session_id, (SELECT title FROM nxt) AS title,
       (SELECT instructor_name FROM nxt) AS instructor_name, (SELECT starts_at FROM nxt) AS starts_at
