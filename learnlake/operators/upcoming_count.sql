-- Sessions starting at or after as_of.
SELECT count(*)::BIGINT AS upcoming_sessions FROM live_sessions WHERE starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
