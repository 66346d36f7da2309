-- Partial updates of live sessions: final meeting and recording URLs of each patched session.
WITH r AS (
  SELECT q.seq, TRY_CAST(NULLIF(regexp_extract(q.path, '([0-9]+)', 1), '') AS BIGINT) AS id,
         CASE WHEN json_valid(q.body) AND json_type(CASE WHEN json_valid(q.body) THEN q.body END) = 'OBJECT' THEN q.body END AS b
  FROM api_requests q JOIN profiles a ON a.id = q.actor_id
  WHERE q.action = 'patch_session' AND NOT a.blocked AND a.role IN ('instructor', 'admin')),
t AS (
  SELECT seq, id,
         json_type(b, '$.meeting_url') IS NOT NULL AS m_p,
         CASE WHEN json_type(b, '$.meeting_url') = 'VARCHAR' THEN b ->> '$.meeting_url' END AS m_v,
         json_type(b, '$.recording_url') IS NOT NULL AS r_p,
         CASE WHEN json_type(b, '$.recording_url') = 'VARCHAR' THEN b ->> '$.recording_url' END AS r_v
  FROM r WHERE b IS NOT NULL AND id IN (SELECT id FROM live_sessions)),
agg AS (SELECT id, bool_or(m_p) AS m_any, arg_max_null(m_v, seq) FILTER (WHERE m_p) AS m_v,
               bool_or(r_p) AS r_any, arg_max_null(r_v, seq) FILTER (WHERE r_p) AS r_v
        FROM t GROUP BY id)
SELECT s.id AS session_id, CASE WHEN agg.m_any THEN agg.m_v ELSE s.meeting_url END AS meeting_url,
       CASE WHEN agg.r_any THEN agg.r_v ELSE s.recording_url END AS recording_url
FROM agg JOIN live_sessions s ON s.id = agg.id
