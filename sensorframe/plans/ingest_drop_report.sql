-- Raw rows lost at each ingest step, by the first reason that applies.
WITH t AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS m,
           CASE WHEN PatientId IS NULL THEN 'no_subject'
                WHEN GlucoseDisplayTime IS NULL THEN 'no_time'
                WHEN Value IS NULL OR isnan(Value) THEN 'no_value'
                WHEN Value <= 0 THEN 'not_positive' END AS reason
    FROM glucose_records
), pairs AS (
    SELECT PatientId, m, count(*) AS c FROM t WHERE reason IS NULL GROUP BY ALL
), known AS (
    SELECT DISTINCT UserId FROM cohort WHERE UserId IS NOT NULL
), counted AS (
    SELECT reason, count(*) AS n FROM t WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL
    SELECT 'duplicate_minute', sum(c - 1) FROM pairs
    UNION ALL
    SELECT CASE WHEN k.UserId IS NULL THEN 'not_in_cohort' ELSE 'kept' END, count(*)
    FROM pairs p LEFT JOIN known k ON p.PatientId = k.UserId GROUP BY 1
)
SELECT reason, CAST(sum(n) AS BIGINT) AS n_rows FROM counted GROUP BY reason HAVING sum(n) > 0
