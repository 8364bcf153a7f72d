-- Runs of at least 15 minutes of low or high readings at most 15 minutes apart.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), k AS (
    SELECT *, CASE WHEN Value < 70 THEN 'low' WHEN Value > 180 THEN 'high' END AS kind FROM r
), s AS (
    SELECT *, CASE WHEN kind = lag(kind) OVER w AND GlucoseDisplayTime - lag(GlucoseDisplayTime) OVER w
                        <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS starts
    FROM k WINDOW w AS (PARTITION BY PatientId ORDER BY GlucoseDisplayTime)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY PatientId ORDER BY GlucoseDisplayTime) AS run FROM s
)
SELECT PatientId, kind, min(GlucoseDisplayTime) AS start_time, max(GlucoseDisplayTime) AS end_time,
       date_diff('minute', min(GlucoseDisplayTime), max(GlucoseDisplayTime)) AS minutes,
       count(*) AS n_readings, CASE kind WHEN 'low' THEN min(Value) ELSE max(Value) END AS extreme_value
FROM runs WHERE kind IS NOT NULL GROUP BY PatientId, run, kind
HAVING date_diff('minute', min(GlucoseDisplayTime), max(GlucoseDisplayTime)) >= 15
