-- Sample entropy (m = 4, r = 0.2 * population deviation) per subject and chunk.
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
), t AS (
    SELECT * FROM p WHERE pos <= n - 5
), pairs AS (
    SELECT a.PatientId, a.Chunk,
           count(*) FILTER (WHERE greatest(abs(a.v - b.v), abs(a.x1 - b.x1), abs(a.x2 - b.x2),
                                           abs(a.x3 - b.x3)) <= 0.2 * a.sd) AS bm,
           count(*) FILTER (WHERE greatest(abs(a.v - b.v), abs(a.x1 - b.x1), abs(a.x2 - b.x2),
                                           abs(a.x3 - b.x3), abs(a.x4 - b.x4)) <= 0.2 * a.sd) AS am
    FROM t a JOIN t b ON a.PatientId = b.PatientId AND a.Chunk = b.Chunk AND a.pos < b.pos
    GROUP BY a.PatientId, a.Chunk
)
SELECT ch.PatientId, ch.Chunk,
       CASE WHEN ch.n > 10 AND am > 0 AND bm > 0 THEN -ln(CAST(am AS DOUBLE) / bm) END AS SampleEntropy
FROM chunks ch LEFT JOIN pairs USING (PatientId, Chunk)
