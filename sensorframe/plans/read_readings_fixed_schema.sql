-- The export under the fixed six-column readings schema.
SELECT CAST(NULL AS INTEGER) AS NumId, PatientId, Value,
       timezone('UTC', GlucoseDisplayTime) AS GlucoseDisplayTime, GlucoseDisplayTimeRaw,
       CAST(NULL AS DATE) AS GlucoseDisplayDate
FROM glucose_records
