-- Four headline counts for the staff console.
SELECT (SELECT count(*) FROM profiles WHERE role = 'student')::BIGINT AS students,
       (SELECT count(*) FROM assignment_submissions WHERE status = 'submitted')::BIGINT AS submitted_submissions,
       (SELECT count(*) FROM live_sessions WHERE starts_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00')::BIGINT AS upcoming_sessions,
       (SELECT count(*) FROM roadmaps WHERE published)::BIGINT AS published_roadmaps
