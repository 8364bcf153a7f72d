-- Per subject, split and 288-row chunk of the filled series: counts, change and trend.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), ids AS (
    SELECT DISTINCT UserId, NumId FROM cohort WHERE UserId IS NOT NULL AND NumId IS NOT NULL
), numbered AS (
    SELECT ids.NumId, r.PatientId, r.GlucoseDisplayTime, r.Value,
           row_number() OVER (PARTITION BY ids.NumId ORDER BY r.GlucoseDisplayTime) AS rr,
           count(*) OVER (PARTITION BY ids.NumId) AS nn
    FROM r JOIN ids ON r.PatientId = ids.UserId
), labelled AS (
    SELECT NumId, PatientId, GlucoseDisplayTime, Value,
           CASE WHEN rr > 1 AND rr <= (6 * nn) // 10 THEN 'train'
                WHEN rr > (6 * nn) // 10 AND rr <= (8 * nn) // 10 THEN 'val'
                WHEN rr > (8 * nn) // 10 THEN 'test' END AS split
    FROM numbered
), splits AS (
    SELECT * FROM labelled WHERE split IS NOT NULL
), g AS (
    SELECT NumId, split, min(GlucoseDisplayTime) AS f, max(GlucoseDisplayTime) AS l,
           avg(CAST(Value AS DOUBLE)) AS m
    FROM splits GROUP BY ALL
), ticks AS (
    SELECT NumId, split, unnest(generate_series(f, l, INTERVAL 5 MINUTE)) AS t, m FROM g
), filled AS (
    SELECT GlucoseDisplayTime, NumId, split, CAST(Value AS DOUBLE) AS Value, CAST(0.0 AS FLOAT) AS IsFilledIn
    FROM splits
    UNION ALL
    SELECT tk.t, tk.NumId, tk.split, tk.m, CAST(1.0 AS FLOAT)
    FROM ticks tk ANTI JOIN splits s
      ON s.NumId = tk.NumId AND s.split = tk.split AND s.GlucoseDisplayTime = tk.t
), fth AS (
    SELECT NumId, split,
           least(min(Value) FILTER (WHERE i = round_even(0.1 * (n - 1), 0)), 70.0) AS lo,
           greatest(min(Value) FILTER (WHERE i = round_even(0.9 * (n - 1), 0)), 180.0) AS hi
    FROM (SELECT NumId, split, Value,
                 row_number() OVER (PARTITION BY NumId, split ORDER BY Value) - 1 AS i,
                 count(*) OVER (PARTITION BY NumId, split) AS n
          FROM filled) o
    GROUP BY NumId, split
), fc AS (
    SELECT f.*, th.lo, th.hi,
           CAST(floor(row_number() OVER (PARTITION BY f.NumId, f.split ORDER BY f.GlucoseDisplayTime) / 288) AS INTEGER) AS Chunk
    FROM filled f JOIN fth th USING (NumId, split)
), cnt AS (
    SELECT NumId, split, Chunk, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(*) FILTER (WHERE Value > hi) AS BIGINT) AS CountAbove,
           CAST(count(*) FILTER (WHERE Value < lo) AS BIGINT) AS CountBelow
    FROM fc GROUP BY ALL
), summary AS (
    SELECT *, CountAbove + CountBelow AS TotalOutOfRange,
           CAST(lag(CountAbove + CountBelow) OVER (PARTITION BY NumId, split ORDER BY Chunk)
                - (CountAbove + CountBelow) AS BIGINT) AS DiffPrevious
    FROM cnt
), summary_t AS (
    SELECT *, CASE WHEN DiffPrevious > 9 THEN 1 WHEN DiffPrevious < -9 THEN -1 ELSE 0 END AS target FROM summary
)
SELECT NumId, split, Chunk, n_rows, CountAbove, CountBelow, TotalOutOfRange, DiffPrevious, target FROM summary_t
