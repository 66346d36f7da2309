-- Typed request rows: body validity, sorted keys and the path's target id.
WITH r AS (SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                          THEN body END AS b
           FROM api_requests)
SELECT seq, action, actor_id, received_at, b IS NOT NULL AS body_valid,
       CASE WHEN b IS NOT NULL THEN list_sort(json_keys(b)) END AS present_keys,
       TRY_CAST(NULLIF(regexp_extract(path, '([0-9]+)', 1), '') AS BIGINT) AS target_id
FROM r
