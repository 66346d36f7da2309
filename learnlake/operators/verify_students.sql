-- Public badge checks.
WITH r AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE action = 'verify_student'),
c AS (SELECT seq, CASE WHEN json_type(b, '$.id') IN ('BIGINT', 'UBIGINT') THEN (b ->> '$.id')::BIGINT
                       WHEN json_type(b, '$.id') = 'VARCHAR' AND regexp_full_match(b ->> '$.id', '-?[0-9]+(\.0+)?')
                         THEN TRY_CAST(TRY_CAST(b ->> '$.id' AS DECIMAL(38,10)) AS BIGINT) END AS id
      FROM r WHERE json_type(b) = 'OBJECT')
SELECT c.seq, c.id, (p.id IS NOT NULL) AS valid, p.full_name, p.member_since, p.role
FROM c LEFT JOIN profiles p ON p.id = c.id WHERE c.id IS NOT NULL
