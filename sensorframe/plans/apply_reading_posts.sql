-- Stored readings after all valid requests; per key the latest arrival, then highest request id, wins.
WITH valid AS (
    SELECT * FROM reading_posts
    WHERE GlucoseDisplayTime IS NOT NULL AND Value IS NOT NULL AND Value >= 0 AND (NumId IS NULL OR NumId >= 0)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY PatientId, GlucoseDisplayTime
                                 ORDER BY received_at DESC, request_id DESC) AS k
    FROM valid
), winners AS (SELECT * FROM ranked WHERE k = 1)
SELECT s.id, CAST(NULL AS BIGINT) AS request_id, s.PatientId, timezone('UTC', s.GlucoseDisplayTime) AS GlucoseDisplayTime, s.Value
FROM glucose_store s ANTI JOIN winners w ON s.PatientId = w.PatientId AND s.GlucoseDisplayTime = w.GlucoseDisplayTime
UNION ALL
SELECT CAST(NULL AS BIGINT), request_id, PatientId, timezone('UTC', GlucoseDisplayTime), Value FROM winners
