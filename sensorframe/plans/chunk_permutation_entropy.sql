-- Permutation entropy of order 4, divided by 3, per subject and chunk.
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
), pat AS (
    SELECT PatientId, Chunk,
           ((x1 < v)::INT + (x2 < v)::INT + (x3 < v)::INT) * 64
         + ((v <= x1)::INT + (x2 < x1)::INT + (x3 < x1)::INT) * 16
         + ((v <= x2)::INT + (x1 <= x2)::INT + (x3 < x2)::INT) * 4
         + ((v <= x3)::INT + (x1 <= x3)::INT + (x2 <= x3)::INT) AS code
    FROM p WHERE pos <= n - 4
), cnt AS (
    SELECT PatientId, Chunk, code, count(*) AS k,
           sum(count(*)) OVER (PARTITION BY PatientId, Chunk) AS w
    FROM pat GROUP BY PatientId, Chunk, code
), h AS (
    SELECT PatientId, Chunk, -sum((k / w) * log2(k / w)) AS H FROM cnt GROUP BY PatientId, Chunk
)
SELECT ch.PatientId, ch.Chunk, CASE WHEN ch.n > 10 THEN H / 3 END AS PermutationEntropy
FROM chunks ch LEFT JOIN h USING (PatientId, Chunk)
