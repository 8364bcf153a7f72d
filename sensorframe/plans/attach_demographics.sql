-- Chunk summaries left-joined to the encoded cohort on the text id.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), s AS (
    SELECT PatientId, CAST(Value AS DOUBLE) AS v,
           CAST(floor(row_number() OVER (PARTITION BY PatientId ORDER BY GlucoseDisplayTime) / 288) AS INTEGER) AS Chunk
    FROM r
), o AS (
    SELECT PatientId, v, row_number() OVER (PARTITION BY PatientId ORDER BY v) - 1 AS i,
           count(*) OVER (PARTITION BY PatientId) AS n
    FROM s
), th AS (
    SELECT PatientId,
           least(min(v) FILTER (WHERE i = round_even(0.1 * (n - 1), 0)), 70.0) AS lo,
           greatest(min(v) FILTER (WHERE i = round_even(0.9 * (n - 1), 0)), 180.0) AS hi
    FROM o GROUP BY PatientId
), cs AS (
    SELECT s.PatientId, s.Chunk, CAST(count(*) FILTER (WHERE v > hi OR v < lo) AS BIGINT) AS TotalOutOfRange
    FROM s JOIN th USING (PatientId) GROUP BY ALL
), enc AS (
    SELECT NumId, UserId, CAST(floor(Age / 10.0) * 10 AS INTEGER) AS AgeGroup,
           CASE WHEN Gender = 'Female' THEN 1 ELSE 0 END AS Sex_Female,
           CASE WHEN Gender = 'Male' THEN 1 ELSE 0 END AS Sex_Male,
           CASE WHEN Treatment = 'yes-both' THEN 1 ELSE 0 END AS Treatment_yes_both,
           CASE WHEN Treatment = 'yes-long-acting' THEN 1 ELSE 0 END AS Treatment_yes_long_acting,
           CASE WHEN Treatment = 'no' THEN 1 ELSE 0 END AS Treatment_no,
           CASE WHEN Treatment = 'yes-fast-acting' THEN 1 ELSE 0 END AS Treatment_yes_fast_acting,
           CASE WHEN floor(Age / 10.0) * 10 = 50 THEN 1 ELSE 0 END AS AgeGroup_50,
           CASE WHEN floor(Age / 10.0) * 10 = 60 THEN 1 ELSE 0 END AS AgeGroup_60,
           CASE WHEN floor(Age / 10.0) * 10 = 70 THEN 1 ELSE 0 END AS AgeGroup_70,
           CASE WHEN floor(Age / 10.0) * 10 = 40 THEN 1 ELSE 0 END AS AgeGroup_40,
           CASE WHEN floor(Age / 10.0) * 10 = 30 THEN 1 ELSE 0 END AS AgeGroup_30,
           CASE WHEN floor(Age / 10.0) * 10 = 80 THEN 1 ELSE 0 END AS AgeGroup_80,
           CASE WHEN floor(Age / 10.0) * 10 = 90 THEN 1 ELSE 0 END AS AgeGroup_90,
           CASE WHEN floor(Age / 10.0) * 10 = 10 THEN 1 ELSE 0 END AS AgeGroup_10
    FROM (SELECT DISTINCT * FROM cohort) c
)
SELECT cs.PatientId, cs.Chunk, enc.NumId, cs.TotalOutOfRange, enc.* EXCLUDE (NumId, UserId)
FROM cs LEFT JOIN enc ON cs.PatientId = enc.UserId
