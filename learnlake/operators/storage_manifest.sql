-- One manifest row per stored file path of submissions and assignment materials.
WITH f AS (
  SELECT 'submission' AS kind, id AS owner_id, file_url AS path, student_id, assignment_id
  FROM assignment_submissions WHERE file_url IS NOT NULL
  UNION ALL
  SELECT 'material', id, attachment_url, NULL, id FROM assignments WHERE attachment_url IS NOT NULL),
p AS (SELECT *, string_split(path, '/') AS parts FROM f),
q AS (SELECT *, parts[len(parts)] AS last, strpos(parts[len(parts)], '-') AS dash FROM p),
n AS (SELECT *, CASE WHEN dash > 0 THEN substr(last, dash + 1) ELSE last END AS file_name,
             CASE WHEN dash > 0 THEN substr(last, 1, dash - 1) END AS millis FROM q)
SELECT kind, owner_id, path, file_name,
       CASE WHEN regexp_full_match(millis, '[0-9]+') THEN epoch_ms(TRY_CAST(millis AS BIGINT)) END AS uploaded_at,
       regexp_replace(file_name, '[^a-zA-Z0-9._-]', '_', 'g') AS safe_name,
       coalesce(CASE WHEN kind = 'submission'
                     THEN len(parts) = 3 AND parts[1] = student_id::VARCHAR AND parts[2] = assignment_id::VARCHAR
                     ELSE len(parts) = 3 AND parts[1] = 'assignment-materials' AND parts[2] = assignment_id::VARCHAR END,
                false) AS matches_owner
FROM n
