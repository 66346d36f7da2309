-- Self-service profile edits: keys outside the editable columns fail the whole change.
WITH r AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE action = 'update_profile'),
k AS (SELECT seq, list_sort(list_filter(json_keys(b), lambda x: x NOT IN ('full_name', 'phone', 'preferred_language', 'time_zone',
                                                                    'reminder_pref'))) AS denied
      FROM r WHERE json_type(b) = 'OBJECT')
SELECT seq, len(denied) = 0 AS allowed, denied AS denied_keys FROM k
