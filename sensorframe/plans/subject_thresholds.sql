-- Each subject's p10 and p90 (index round_half_even(q * (n - 1))) and widened range.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), o AS (
    SELECT PatientId, CAST(Value AS DOUBLE) AS v,
           row_number() OVER (PARTITION BY PatientId ORDER BY Value) - 1 AS i,
           count(*) OVER (PARTITION BY PatientId) AS n
    FROM r
), q AS (
    SELECT PatientId, CAST(max(n) AS BIGINT) AS n_readings,
           min(v) FILTER (WHERE i = round_even(0.1 * (n - 1), 0)) AS p10,
           min(v) FILTER (WHERE i = round_even(0.9 * (n - 1), 0)) AS p90
    FROM o GROUP BY PatientId
)
SELECT PatientId, n_readings, p10, p90, least(p10, 70.0) AS lower, greatest(p90, 180.0) AS upper FROM q
