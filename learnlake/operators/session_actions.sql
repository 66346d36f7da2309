-- The action each session offers at as_of.
SELECT id AS session_id, starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AS upcoming,
       CASE WHEN starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
            THEN CASE WHEN meeting_url IS NOT NULL AND meeting_url <> '' THEN 'Join' ELSE 'Add to calendar' END
            ELSE CASE WHEN recording_url IS NOT NULL AND recording_url <> '' THEN 'Watch recording' ELSE 'Completed' END
       END AS action
FROM live_sessions
