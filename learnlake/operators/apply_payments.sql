-- One bill per accepted payment request, repeats included.
WITH r AS (
  SELECT seq, received_at,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS b
  FROM api_requests WHERE action = 'payment'),
n AS (
  SELECT seq, received_at,
    CASE WHEN json_type(b, '$.student_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(b, '$.student_id') = 'VARCHAR' AND regexp_full_match(b ->> '$.student_id', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(b ->> '$.student_id' AS DECIMAL(38,10)) END AS sid_n,
    CASE WHEN json_type(b, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(b, '$.amount') = 'VARCHAR' AND regexp_full_match(b ->> '$.amount', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(b ->> '$.amount' AS DECIMAL(38,10)) END AS amt_n,
    CASE WHEN json_type(b, '$.currency') = 'VARCHAR' THEN b ->> '$.currency' ELSE 'INR' END AS currency
  FROM r WHERE b IS NOT NULL),
bills AS (
  SELECT seq, received_at, CASE WHEN sid_n = floor(sid_n) THEN TRY_CAST(sid_n AS BIGINT) END AS student_id,
         TRY_CAST(amt_n AS DECIMAL(18,4)) AS amount, currency
  FROM n)
SELECT seq, student_id, amount, currency, CAST(timezone('UTC', received_at) AS DATE) AS billed_on
FROM bills WHERE student_id IS NOT NULL AND amount IS NOT NULL AND amount <> 0
