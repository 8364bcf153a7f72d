-- Night (00:00-06:00 UTC) Poincare variability per subject and calendar month.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), x AS (
    SELECT PatientId, GlucoseDisplayTime AS t, CAST(Value AS DOUBLE) AS v,
           year(GlucoseDisplayTime) AS y, month(GlucoseDisplayTime) AS m
    FROM r
), g AS (
    SELECT PatientId, y, m, min(CAST(t AS DATE)) AS Date FROM x GROUP BY ALL
), nights AS (
    SELECT PatientId, y, m, v, lag(v, 1) OVER w AS l1, lag(v, 2) OVER w AS l2
    FROM x WHERE strftime(t, '%H:%M:%S') BETWEEN '00:00:00' AND '06:00:00'
    WINDOW w AS (PARTITION BY PatientId, y, m ORDER BY t)
), a AS (
    SELECT PatientId, y, m, count(*) AS n, var_pop(v - l1) AS vd, var_pop(v - 2 * l1 + l2) AS vdd
    FROM nights GROUP BY ALL
)
SELECT g.PatientId, g.Date,
       CASE WHEN n >= 3 THEN sqrt(vdd / 2) END AS SleepSDShort,
       CASE WHEN n >= 3 THEN sqrt(abs(2 * vd - vdd / 2)) END AS SleepSDLong,
       CASE WHEN n >= 3 THEN CASE WHEN sqrt(abs(2 * vd - vdd / 2)) > 1e-9
            THEN sqrt(vdd / 2) / sqrt(abs(2 * vd - vdd / 2)) ELSE 0.0 END END AS SleepSDRatio
FROM g LEFT JOIN a USING (PatientId, y, m)
