-- Upcoming sessions in start order.
SELECT id AS session_id, title, instructor_name, starts_at,
       (row_number() OVER (ORDER BY starts_at, id))::INT AS position
FROM live_sessions WHERE starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
