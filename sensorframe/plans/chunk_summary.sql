-- Twelve summary statistics per subject and 288-reading chunk.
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
), o AS (
    SELECT PatientId, v, row_number() OVER (PARTITION BY PatientId ORDER BY v) - 1 AS i,
           count(*) OVER (PARTITION BY PatientId) AS n
    FROM s
), th AS (
    SELECT PatientId,
           least(min(v) FILTER (WHERE i = round_even(0.1 * (n - 1), 0)), 70.0) AS lo,
           greatest(min(v) FILTER (WHERE i = round_even(0.9 * (n - 1), 0)), 180.0) AS hi
    FROM o GROUP BY PatientId
), d AS (
    SELECT s.PatientId, s.v, th.lo, th.hi,
           CAST(floor(s.rk / 288) AS INTEGER) AS Chunk,
           CASE WHEN l1 IS NULL THEN 0.0 ELSE v - l1 END AS d1,
           CASE WHEN l1 IS NULL THEN 0.0 WHEN l2 IS NULL THEN v - l1 ELSE (v - l1) - (l1 - l2) END AS d2
    FROM s JOIN th USING (PatientId)
)
SELECT PatientId, Chunk, avg(v) AS Mean, stddev_samp(v) AS StdDev,
       CAST(quantile_disc(v, 0.5) AS DOUBLE) AS Median, min(v) AS Min, max(v) AS Max,
       avg(d1) AS AvgFirstDiff, avg(d2) AS AvgSecDiff,
       stddev_samp(d1) AS StdFirstDiff, stddev_samp(d2) AS StdSecDiff,
       CAST(count(*) FILTER (WHERE v > hi) AS BIGINT) AS CountAbove,
       CAST(count(*) FILTER (WHERE v < lo) AS BIGINT) AS CountBelow,
       CAST(count(*) FILTER (WHERE v > hi OR v < lo) AS BIGINT) AS TotalOutOfRange
FROM d GROUP BY PatientId, Chunk
