-- Even 5-minute series: first valid reading per clock-aligned bucket, bucket mean in gaps.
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
)
SELECT * FROM even
