-- Per student, unread feed items at as_of that the feed one poll earlier did not hold.
WITH items AS (
  SELECT 'assignment-' || id::VARCHAR AS item_id, coalesce(created_at, due_at) AS created_at, 0 AS side, due_at AS w, id,
         NULL::TIMESTAMPTZ AS starts_at
  FROM assignments WHERE published
  UNION ALL
  SELECT 'session-' || id::VARCHAR, coalesce(created_at, starts_at), 1, starts_at, id, starts_at FROM live_sessions),
now_feed AS (SELECT item_id, created_at FROM items
             WHERE side = 0 OR starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
             ORDER BY created_at DESC NULLS LAST, side, w ASC NULLS LAST, id LIMIT 25),
prev_feed AS (SELECT item_id FROM items
              WHERE side = 0 OR starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' - INTERVAL 60 SECOND
              ORDER BY created_at DESC NULLS LAST, side, w ASC NULLS LAST, id LIMIT 25),
fresh AS (SELECT * FROM now_feed WHERE item_id NOT IN (SELECT item_id FROM prev_feed)),
r AS (
  SELECT seq, actor_id,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
  FROM api_requests WHERE action = 'mark_read' AND actor_id IS NOT NULL),
n AS (
  SELECT seq, actor_id,
    CASE WHEN json_type(b, '$.seen_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(b, '$.seen_at') = 'VARCHAR' AND regexp_full_match(b ->> '$.seen_at', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(b ->> '$.seen_at' AS DECIMAL(38,10)) END AS ms_n
  FROM r WHERE b IS NOT NULL),
cur AS (SELECT actor_id, epoch_ms(arg_max(TRY_CAST(ms_n AS BIGINT), seq)) AS seen_at FROM n
        WHERE ms_n = floor(ms_n) AND TRY_CAST(ms_n AS BIGINT) IS NOT NULL GROUP BY actor_id),
c AS (SELECT p.id AS student_id,
             coalesce(cur.seen_at::TIMESTAMPTZ, TIMESTAMPTZ '2025-11-01 00:00:00+00' - INTERVAL 7 DAY) AS cursor
      FROM profiles p LEFT JOIN cur ON cur.actor_id = p.id WHERE p.role = 'student')
SELECT c.student_id, f.item_id FROM c JOIN fresh f ON f.created_at > c.cursor
WHERE (SELECT count(*) FROM prev_feed) > 0
