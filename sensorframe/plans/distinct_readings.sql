-- Distinct (subject, minute, value) triples of valid readings.
SELECT DISTINCT PatientId,
       date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
       Value
FROM glucose_records
WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
  AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
