-- Spread of each subject's readings by clock hour.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), h AS (
    SELECT *, CAST(hour(GlucoseDisplayTime) AS INT) AS hour,
           row_number() OVER (PARTITION BY PatientId, hour(GlucoseDisplayTime) ORDER BY Value) - 1 AS i,
           count(*) OVER (PARTITION BY PatientId, hour(GlucoseDisplayTime)) AS n
    FROM r
)
SELECT PatientId, hour, count(DISTINCT CAST(GlucoseDisplayTime AS DATE)) AS n_days, count(*) AS n_readings,
       CAST(min(Value) FILTER (i = round_even(0.05::DOUBLE * (n - 1), 0)) AS DOUBLE) AS p05,
       CAST(min(Value) FILTER (i = round_even(0.25::DOUBLE * (n - 1), 0)) AS DOUBLE) AS p25,
       CAST(min(Value) FILTER (i = round_even(0.5::DOUBLE * (n - 1), 0)) AS DOUBLE) AS p50,
       CAST(min(Value) FILTER (i = round_even(0.75::DOUBLE * (n - 1), 0)) AS DOUBLE) AS p75,
       CAST(min(Value) FILTER (i = round_even(0.95::DOUBLE * (n - 1), 0)) AS DOUBLE) AS p95,
       avg((Value < 70)::INT) AS share_below, avg((Value > 180)::INT) AS share_above
FROM h GROUP BY PatientId, hour
