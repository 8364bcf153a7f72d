-- Chunk out-of-range counts and trend label on the even 5-minute series.
WITH x AS (
    SELECT PatientId, timezone('UTC', GlucoseDisplayTime) AS t, Value,
           time_bucket(INTERVAL 5 MINUTE, timezone('UTC', GlucoseDisplayTime)) AS bs
    FROM glucose_records WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
), valid AS (
    SELECT PatientId, bs, t, CAST(Value AS DOUBLE) AS v FROM x
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
), firsts AS (
    SELECT PatientId, bs, min(t) AS ft FROM valid GROUP BY ALL
), bv AS (
    SELECT a.PatientId, a.bs, min(a.v) AS v
    FROM valid a JOIN firsts f ON a.PatientId = f.PatientId AND a.bs = f.bs AND a.t = f.ft
    GROUP BY ALL
), span AS (
    SELECT PatientId, min(bs) AS lo, max(bs) AS hi FROM x GROUP BY ALL
), means AS (
    SELECT PatientId, avg(v) AS m FROM bv GROUP BY ALL
), g AS (
    SELECT PatientId, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS bucket_start FROM span
), even AS (
    SELECT g.PatientId, g.bucket_start, coalesce(bv.v, means.m) AS Value,
           CASE WHEN bv.v IS NULL THEN 1 ELSE 0 END AS IsFilledIn
    FROM g LEFT JOIN bv ON g.PatientId = bv.PatientId AND g.bucket_start = bv.bs
    LEFT JOIN means ON g.PatientId = means.PatientId
), o AS (
    SELECT PatientId, Value AS v, row_number() OVER (PARTITION BY PatientId ORDER BY Value) - 1 AS i,
           count(*) OVER (PARTITION BY PatientId) AS n
    FROM even WHERE Value IS NOT NULL
), th AS (
    SELECT PatientId,
           least(min(v) FILTER (WHERE i = round_even(0.1 * (n - 1), 0)), 70.0) AS lo,
           greatest(min(v) FILTER (WHERE i = round_even(0.9 * (n - 1), 0)), 180.0) AS hi
    FROM o GROUP BY PatientId
), c AS (
    SELECT e.PatientId, e.Value, th.lo, th.hi,
           CAST(floor(row_number() OVER (PARTITION BY e.PatientId ORDER BY e.bucket_start) / 288) AS INTEGER) AS Chunk
    FROM even e LEFT JOIN th USING (PatientId)
), a AS (
    SELECT PatientId, Chunk, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(*) FILTER (WHERE Value > hi) AS BIGINT) AS CountAbove,
           CAST(count(*) FILTER (WHERE Value < lo) AS BIGINT) AS CountBelow
    FROM c GROUP BY PatientId, Chunk
), b AS (
    SELECT *, CountAbove + CountBelow AS TotalOutOfRange FROM a
), d AS (
    SELECT *, lag(TotalOutOfRange) OVER (PARTITION BY PatientId ORDER BY Chunk) - TotalOutOfRange AS DiffPrevious
    FROM b
)
SELECT PatientId, Chunk, n_rows, CountAbove, CountBelow, TotalOutOfRange, CAST(DiffPrevious AS BIGINT) AS DiffPrevious,
       CASE WHEN DiffPrevious > 9 THEN 1 WHEN DiffPrevious < -9 THEN -1 ELSE 0 END AS target
FROM d
