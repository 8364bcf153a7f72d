-- Per subject of the app's store: rows, lowest and highest value, first and last time.
SELECT PatientId, CAST(count(*) AS BIGINT) AS n_rows, min(Value) AS min_value, max(Value) AS max_value,
       min(timezone('UTC', GlucoseDisplayTime)) AS first_time, max(timezone('UTC', GlucoseDisplayTime)) AS last_time
FROM glucose_store GROUP BY PatientId
