-- Readings beyond both the population p10/p90 and the fixed limits 70 and 180.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), o AS (
    SELECT CAST(Value AS DOUBLE) AS v, row_number() OVER (ORDER BY Value) - 1 AS i, count(*) OVER () AS n
    FROM r
), q AS (
    SELECT min(v) FILTER (WHERE i = round_even(0.1 * (n - 1), 0)) AS p10,
           min(v) FILTER (WHERE i = round_even(0.9 * (n - 1), 0)) AS p90
    FROM o
)
SELECT r.PatientId, r.GlucoseDisplayTime, r.Value, q.p10, q.p90,
       CASE WHEN r.Value < q.p10 AND r.Value < 70 THEN 1 ELSE 0 END AS is_low,
       CASE WHEN r.Value > q.p90 AND r.Value > 180 THEN 1 ELSE 0 END AS is_high
FROM r CROSS JOIN q
