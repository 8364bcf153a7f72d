-- Hourly time in range per subject and 12-reading chunk.
WITH r AS (
    SELECT PatientId,
           date_trunc('minute', timezone('UTC', GlucoseDisplayTime)) AS GlucoseDisplayTime,
           min(Value) AS Value
    FROM glucose_records
    WHERE PatientId IS NOT NULL AND GlucoseDisplayTime IS NOT NULL
      AND Value IS NOT NULL AND NOT isnan(Value) AND Value > 0
    GROUP BY 1, 2
), s AS (
    SELECT PatientId, GlucoseDisplayTime, Value, CAST(Value AS DOUBLE) AS v,
           CAST(floor(row_number() OVER (PARTITION BY PatientId ORDER BY GlucoseDisplayTime) / 12) AS INTEGER) AS Chunk
    FROM r
), st AS (
    SELECT PatientId, Chunk,
           max(CASE WHEN v < 70 OR v > 180 THEN 1 ELSE 0 END) AS any_out_of_range,
           avg(v) AS mean_value, stddev_samp(v) AS std_value,
           CAST(quantile_disc(v, 0.5) AS DOUBLE) AS median_value,
           min(v) AS min_value, max(v) AS max_value,
           CAST(count(*) FILTER (WHERE v < 70) AS BIGINT) AS count_below,
           CAST(count(*) FILTER (WHERE v > 180) AS BIGINT) AS count_above,
           count(*) FILTER (WHERE v < 70) / 12.0 AS pct_below,
           count(*) FILTER (WHERE v > 180) / 12.0 AS pct_above
    FROM s GROUP BY PatientId, Chunk
)
SELECT * FROM st
