-- UTC date, month and clock time of each clean reading.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
)
SELECT PatientId, GlucoseDisplayTime, Value,
       CAST(GlucoseDisplayTime AS DATE) AS GlucoseDisplayDate,
       CAST(month(GlucoseDisplayTime) AS INTEGER) AS month,
       strftime(GlucoseDisplayTime, '%H:%M:%S') AS time_of_day
FROM r
