-- Clean per-minute readings in subject and time order.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
)
SELECT PatientId, GlucoseDisplayTime, Value FROM r ORDER BY PatientId, GlucoseDisplayTime
