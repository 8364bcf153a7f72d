-- Time in range by sex, treatment and age group, each subject weighing the same.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), s AS (
    SELECT PatientId, count(*) AS n, avg(Value::DOUBLE) AS mean, avg((Value < 70)::INT) AS below,
           avg((Value BETWEEN 70 AND 180)::INT) AS inside, avg((Value > 180)::INT) AS above
    FROM r GROUP BY 1
), c AS (
    SELECT s.*, cohort.* FROM (SELECT DISTINCT * FROM cohort) cohort JOIN s ON PatientId = UserId
), d AS (
    SELECT *, 'sex' AS dimension,
           CASE WHEN Gender IN ('Female', 'Male') THEN Gender ELSE 'other' END AS level FROM c
    UNION ALL
    SELECT *, 'treatment', CASE WHEN Treatment IN ('no', 'yes-both', 'yes-fast-acting', 'yes-long-acting')
                                THEN Treatment ELSE 'other' END FROM c
    UNION ALL
    SELECT *, 'age_group', coalesce(CAST(CAST(floor(Age / 10) * 10 AS INT) AS VARCHAR), 'other') FROM c
)
SELECT dimension, level, count(*) AS n_subjects, CAST(sum(n) AS BIGINT) AS n_readings, avg(mean) AS mean_value,
       avg(below) AS share_below, avg(inside) AS share_in_range, avg(above) AS share_above
FROM d GROUP BY dimension, level
