-- Clean readings of the subjects with numeric id 1, tagged with that id.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), ids AS (
    SELECT DISTINCT NumId, UserId FROM cohort WHERE NumId IN (1) AND UserId IS NOT NULL
)
SELECT ids.NumId, r.PatientId, r.GlucoseDisplayTime, r.Value
FROM r JOIN ids ON r.PatientId = ids.UserId
