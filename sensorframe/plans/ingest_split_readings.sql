-- Clean, numbered readings split chronologically per subject (60/20/20, first row dropped).
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), ids AS (
    SELECT DISTINCT UserId, NumId FROM cohort WHERE UserId IS NOT NULL AND NumId IS NOT NULL
), numbered AS (
    SELECT ids.NumId, r.PatientId, r.GlucoseDisplayTime, r.Value,
           row_number() OVER (PARTITION BY ids.NumId ORDER BY r.GlucoseDisplayTime) AS rr,
           count(*) OVER (PARTITION BY ids.NumId) AS nn
    FROM r JOIN ids ON r.PatientId = ids.UserId
), labelled AS (
    SELECT NumId, PatientId, GlucoseDisplayTime, Value,
           CASE WHEN rr > 1 AND rr <= (6 * nn) // 10 THEN 'train'
                WHEN rr > (6 * nn) // 10 AND rr <= (8 * nn) // 10 THEN 'val'
                WHEN rr > (8 * nn) // 10 THEN 'test' END AS split
    FROM numbered
), splits AS (
    SELECT * FROM labelled WHERE split IS NOT NULL
)
SELECT NumId, PatientId, GlucoseDisplayTime, Value, split FROM splits
