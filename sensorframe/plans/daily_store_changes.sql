-- Per day of arrival, what its requests change in the stored readings; a key is new only once.
WITH checked AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, PatientId, GlucoseDisplayTime,
           GlucoseDisplayTime IS NOT NULL AND Value IS NOT NULL AND Value >= 0 AND (NumId IS NULL OR NumId >= 0) AS valid
    FROM reading_posts
), requests AS (
    SELECT day, count(*) AS n_requests, count(*) FILTER (NOT valid) AS n_rejected FROM checked GROUP BY day
), named AS (
    SELECT PatientId, GlucoseDisplayTime, day, row_number() OVER (PARTITION BY PatientId, GlucoseDisplayTime ORDER BY day) = 1 AS first_day
    FROM (SELECT DISTINCT PatientId, GlucoseDisplayTime, day FROM checked WHERE valid)
), held AS (
    SELECT PatientId, GlucoseDisplayTime, count(*) AS copies FROM glucose_store GROUP BY ALL
), changed AS (
    SELECT day, count(*) FILTER (first_day AND copies IS NULL) AS n_inserted,
           count(*) FILTER (NOT first_day OR copies IS NOT NULL) AS n_replaced,
           sum(CASE WHEN first_day THEN 1 - coalesce(copies, 0) ELSE 0 END) AS growth
    FROM named LEFT JOIN held USING (PatientId, GlucoseDisplayTime) GROUP BY day
)
SELECT day, n_requests, n_rejected, coalesce(n_inserted, 0) AS n_inserted, coalesce(n_replaced, 0) AS n_replaced,
       CAST((SELECT count(*) FROM glucose_store) + coalesce(sum(growth) OVER (ORDER BY day), 0) AS BIGINT) AS n_rows
FROM requests LEFT JOIN changed USING (day)
