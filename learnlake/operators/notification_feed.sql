-- The newest 25 published assignments and upcoming sessions.
WITH items AS (
  SELECT 'assignment-' || id::VARCHAR AS item_id, 'assignment' AS type, title,
         CASE WHEN due_at IS NULL THEN 'New assignment posted'
              ELSE 'New assignment · Due ' || strftime(timezone('UTC', due_at), '%d %b %Y') END AS sub,
         coalesce(created_at, due_at) AS created_at, 0 AS side, due_at AS w, id
  FROM assignments WHERE published
  UNION ALL
  SELECT 'session-' || id::VARCHAR, 'session', title,
         'Live session · ' || strftime(timezone('UTC', starts_at), '%d %b, %-H:%M'),
         coalesce(created_at, starts_at), 1, starts_at, id
  FROM live_sessions WHERE starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, side, w ASC NULLS LAST, id) AS position FROM items)
SELECT item_id, type, title, sub, created_at, position::INT AS position FROM ranked WHERE position <= 25
