-- Poincare short- and long-term variability per subject and 288-reading chunk.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), s AS (
    SELECT PatientId, GlucoseDisplayTime, CAST(Value AS DOUBLE) AS v,
           row_number() OVER w AS rk,
           lag(CAST(Value AS DOUBLE), 1) OVER w AS l1,
           lag(CAST(Value AS DOUBLE), 2) OVER w AS l2
    FROM r WINDOW w AS (PARTITION BY PatientId ORDER BY GlucoseDisplayTime)
), c AS (
    SELECT PatientId, GlucoseDisplayTime, v, CAST(floor(rk / 288) AS INTEGER) AS Chunk FROM s
), p AS (
    SELECT PatientId, Chunk, v,
           row_number() OVER o - 1 AS pos,
           count(*) OVER (PARTITION BY PatientId, Chunk) AS n,
           stddev_pop(v) OVER (PARTITION BY PatientId, Chunk) AS sd,
           lag(v, 1) OVER o AS b1, lag(v, 2) OVER o AS b2,
           lead(v, 1) OVER o AS x1, lead(v, 2) OVER o AS x2, lead(v, 3) OVER o AS x3, lead(v, 4) OVER o AS x4
    FROM c WINDOW o AS (PARTITION BY PatientId, Chunk ORDER BY GlucoseDisplayTime)
), chunks AS (
    SELECT DISTINCT PatientId, Chunk, n FROM p
), a AS (
    SELECT PatientId, Chunk, max(n) AS n, var_pop(v - b1) AS vd, var_pop(v - 2 * b1 + b2) AS vdd
    FROM p GROUP BY PatientId, Chunk
)
SELECT PatientId, Chunk,
       CASE WHEN n >= 3 THEN sqrt(vdd / 2) END AS ShortTermVariance,
       CASE WHEN n >= 3 THEN sqrt(abs(2 * vd - vdd / 2)) END AS LongTermVariance,
       CASE WHEN n >= 3 THEN CASE WHEN sqrt(abs(2 * vd - vdd / 2)) > 1e-9
            THEN sqrt(vdd / 2) / sqrt(abs(2 * vd - vdd / 2)) ELSE 0.0 END END AS VarianceRatio
FROM a
