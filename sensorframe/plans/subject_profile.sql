-- Per subject: count, first and last time, mean, min and max of clean per-minute readings.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
)
SELECT PatientId, CAST(count(*) AS BIGINT) AS n_readings,
       min(GlucoseDisplayTime) AS first_time, max(GlucoseDisplayTime) AS last_time,
       avg(CAST(Value AS DOUBLE)) AS mean_value,
       CAST(min(Value) AS DOUBLE) AS min_value, CAST(max(Value) AS DOUBLE) AS max_value
FROM r GROUP BY PatientId
