-- Scans a scanner accepts: the first, then each one at least 1.5 s after the last accepted scan.
WITH RECURSIVE s AS (
  SELECT seq, device_id, epoch_us(received_at) AS t,
         row_number() OVER (PARTITION BY device_id ORDER BY received_at, seq) AS k
  FROM api_requests WHERE action = 'mark_attendance' AND device_id IS NOT NULL),
walk AS (
  SELECT device_id, k, seq, true AS accepted, t + 1500000 AS until FROM s WHERE k = 1
  UNION ALL
  SELECT s.device_id, s.k, s.seq, s.t >= w.until, CASE WHEN s.t >= w.until THEN s.t + 1500000 ELSE w.until END
  FROM walk w JOIN s ON s.device_id = w.device_id AND s.k = w.k + 1)
SELECT seq, device_id, accepted FROM walk
