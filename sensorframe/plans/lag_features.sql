-- Values and hourly statistics of the two readings before each reading; rows with a NULL dropped.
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
), j AS (
    SELECT s.PatientId, s.GlucoseDisplayTime, s.Value, st.* EXCLUDE (PatientId, Chunk)
    FROM s JOIN st USING (PatientId, Chunk)
), l AS (
    SELECT PatientId, GlucoseDisplayTime, Value, mean_value, std_value,
           lag(Value, 1) OVER w AS value_lag_1,
           lag(mean_value, 1) OVER w AS mean_lag_1,
           lag(std_value, 1) OVER w AS std_dev_lag_1,
           lag(median_value, 1) OVER w AS med_lag_1,
           lag(min_value, 1) OVER w AS min_lag_1,
           lag(max_value, 1) OVER w AS max_lag_1,
           lag(count_below, 1) OVER w AS cnt_bel_lag_1,
           lag(count_above, 1) OVER w AS cnt_abv_lag_1,
           lag(pct_below, 1) OVER w AS perc_belw_lag_1,
           lag(pct_above, 1) OVER w AS perc_abv_lag_1,
           lag(Value, 2) OVER w AS value_lag_2,
           lag(mean_value, 2) OVER w AS mean_lag_2,
           lag(std_value, 2) OVER w AS std_dev_lag_2,
           lag(median_value, 2) OVER w AS med_lag_2,
           lag(min_value, 2) OVER w AS min_lag_2,
           lag(max_value, 2) OVER w AS max_lag_2,
           lag(count_below, 2) OVER w AS cnt_bel_lag_2,
           lag(count_above, 2) OVER w AS cnt_abv_lag_2,
           lag(pct_below, 2) OVER w AS perc_belw_lag_2,
           lag(pct_above, 2) OVER w AS perc_abv_lag_2
    FROM j WINDOW w AS (PARTITION BY PatientId ORDER BY GlucoseDisplayTime)
)
SELECT * FROM l
WHERE std_value IS NOT NULL AND value_lag_1 IS NOT NULL AND mean_lag_1 IS NOT NULL AND std_dev_lag_1 IS NOT NULL AND med_lag_1 IS NOT NULL AND min_lag_1 IS NOT NULL AND max_lag_1 IS NOT NULL AND cnt_bel_lag_1 IS NOT NULL AND cnt_abv_lag_1 IS NOT NULL AND perc_belw_lag_1 IS NOT NULL AND perc_abv_lag_1 IS NOT NULL AND value_lag_2 IS NOT NULL AND mean_lag_2 IS NOT NULL AND std_dev_lag_2 IS NOT NULL AND med_lag_2 IS NOT NULL AND min_lag_2 IS NOT NULL AND max_lag_2 IS NOT NULL AND cnt_bel_lag_2 IS NOT NULL AND cnt_abv_lag_2 IS NOT NULL AND perc_belw_lag_2 IS NOT NULL AND perc_abv_lag_2 IS NOT NULL
