-- The 31-wide model vector per chunk; rows with a NULL or NaN position are skipped.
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
), fr AS (
    SELECT f.NumId, f.split, f.GlucoseDisplayTime AS t, f.Value AS v, th.lo, th.hi,
           row_number() OVER w AS rk, lag(f.Value, 1) OVER w AS l1, lag(f.Value, 2) OVER w AS l2
    FROM filled f JOIN fth th USING (NumId, split)
    WINDOW w AS (PARTITION BY f.NumId, f.split ORDER BY f.GlucoseDisplayTime)
), fc AS (
    SELECT *, CAST(floor(rk / 288) AS INTEGER) AS Chunk,
           CASE WHEN l1 IS NULL THEN 0.0 ELSE v - l1 END AS d1,
           CASE WHEN l1 IS NULL THEN 0.0 WHEN l2 IS NULL THEN v - l1 ELSE (v - l1) - (l1 - l2) END AS d2
    FROM fr
), fp AS (
    SELECT NumId, split, Chunk, v,
           row_number() OVER o - 1 AS pos,
           count(*) OVER (PARTITION BY NumId, split, Chunk) AS n,
           stddev_pop(v) OVER (PARTITION BY NumId, split, Chunk) AS sd,
           lag(v, 1) OVER o AS b1, lag(v, 2) OVER o AS b2,
           lead(v, 1) OVER o AS x1, lead(v, 2) OVER o AS x2, lead(v, 3) OVER o AS x3, lead(v, 4) OVER o AS x4
    FROM fc WINDOW o AS (PARTITION BY NumId, split, Chunk ORDER BY t)
), summ AS (
    SELECT NumId, split, Chunk, avg(v) AS Mean, stddev_samp(v) AS StdDev, CAST(quantile_disc(v, 0.5) AS DOUBLE) AS Median,
           min(v) AS Min, max(v) AS Max, avg(d1) AS AvgFirstDiff, avg(d2) AS AvgSecDiff,
           stddev_samp(d1) AS StdFirstDiff, stddev_samp(d2) AS StdSecDiff,
           CAST(count(*) FILTER (WHERE v > hi) AS BIGINT) AS CountAbove,
           CAST(count(*) FILTER (WHERE v < lo) AS BIGINT) AS CountBelow
    FROM fc GROUP BY ALL
), poin AS (
    SELECT NumId, split, Chunk, max(n) AS n, var_pop(v - b1) AS vd, var_pop(v - 2 * b1 + b2) AS vdd FROM fp GROUP BY ALL
), tpl AS (
    SELECT * FROM fp WHERE pos <= n - 5
), samp AS (
    SELECT a.NumId, a.split, a.Chunk,
           count(*) FILTER (WHERE greatest(abs(a.v - b.v), abs(a.x1 - b.x1), abs(a.x2 - b.x2),
                                           abs(a.x3 - b.x3)) <= 0.2 * a.sd) AS bm,
           count(*) FILTER (WHERE greatest(abs(a.v - b.v), abs(a.x1 - b.x1), abs(a.x2 - b.x2),
                                           abs(a.x3 - b.x3), abs(a.x4 - b.x4)) <= 0.2 * a.sd) AS am
    FROM tpl a JOIN tpl b ON a.NumId = b.NumId AND a.split = b.split AND a.Chunk = b.Chunk AND a.pos < b.pos
    GROUP BY ALL
), pat AS (
    SELECT NumId, split, Chunk,
           ((x1 < v)::INT + (x2 < v)::INT + (x3 < v)::INT) * 64
         + ((v <= x1)::INT + (x2 < x1)::INT + (x3 < x1)::INT) * 16
         + ((v <= x2)::INT + (x1 <= x2)::INT + (x3 < x2)::INT) * 4
         + ((v <= x3)::INT + (x1 <= x3)::INT + (x2 <= x3)::INT) AS code
    FROM fp WHERE pos <= n - 4
), pcnt AS (
    SELECT NumId, split, Chunk, code, count(*) AS k, sum(count(*)) OVER (PARTITION BY NumId, split, Chunk) AS w
    FROM pat GROUP BY NumId, split, Chunk, code
), pent AS (
    SELECT NumId, split, Chunk, -sum((k / w) * log2(k / w)) AS H FROM pcnt GROUP BY ALL
), feat AS (
    SELECT s.NumId, s.split, s.Chunk,
           CASE WHEN p.n >= 3 THEN sqrt(p.vdd / 2) END AS ShortTermVariance,
           CASE WHEN p.n >= 3 THEN sqrt(abs(2 * p.vd - p.vdd / 2)) END AS LongTermVariance,
           CASE WHEN p.n >= 3 THEN CASE WHEN sqrt(abs(2 * p.vd - p.vdd / 2)) > 1e-9
                THEN sqrt(p.vdd / 2) / sqrt(abs(2 * p.vd - p.vdd / 2)) ELSE 0.0 END END AS VarianceRatio,
           CASE WHEN p.n > 10 AND sa.am > 0 AND sa.bm > 0 THEN -ln(CAST(sa.am AS DOUBLE) / sa.bm) END AS SampleEntropy,
           CASE WHEN p.n > 10 THEN pe.H / 3 END AS PermutationEntropy,
           s.Mean, s.StdDev, s.Median, s.Min, s.Max, s.AvgFirstDiff, s.AvgSecDiff, s.StdFirstDiff, s.StdSecDiff,
           s.CountAbove, s.CountBelow, s.CountAbove + s.CountBelow AS TotalOutOfRange
    FROM summ s JOIN poin p USING (NumId, split, Chunk)
    LEFT JOIN samp sa USING (NumId, split, Chunk) LEFT JOIN pent pe USING (NumId, split, Chunk)
), featc AS (
    SELECT *, CAST(lag(TotalOutOfRange) OVER (PARTITION BY NumId, split ORDER BY Chunk) - TotalOutOfRange AS BIGINT)
              AS DiffPrevious
    FROM feat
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
), ft AS (
    SELECT featc.* EXCLUDE (DiffPrevious), enc.Sex_Female, enc.Sex_Male, enc.Treatment_yes_both, enc.Treatment_yes_long_acting, enc.Treatment_no, enc.Treatment_yes_fast_acting, enc.AgeGroup_50, enc.AgeGroup_60, enc.AgeGroup_70, enc.AgeGroup_40, enc.AgeGroup_30, enc.AgeGroup_80, enc.AgeGroup_90, enc.AgeGroup_10, featc.DiffPrevious,
           CASE WHEN featc.DiffPrevious > 9 THEN 1 WHEN featc.DiffPrevious < -9 THEN -1 ELSE 0 END AS target
    FROM featc LEFT JOIN enc USING (NumId)
), zs AS (
    SELECT *, avg(CAST(ShortTermVariance AS DOUBLE)) OVER g AS m_ShortTermVariance, stddev_samp(CAST(ShortTermVariance AS DOUBLE)) OVER g AS sd_ShortTermVariance,
           avg(CAST(LongTermVariance AS DOUBLE)) OVER g AS m_LongTermVariance, stddev_samp(CAST(LongTermVariance AS DOUBLE)) OVER g AS sd_LongTermVariance,
           avg(CAST(VarianceRatio AS DOUBLE)) OVER g AS m_VarianceRatio, stddev_samp(CAST(VarianceRatio AS DOUBLE)) OVER g AS sd_VarianceRatio,
           avg(CAST(SampleEntropy AS DOUBLE)) OVER g AS m_SampleEntropy, stddev_samp(CAST(SampleEntropy AS DOUBLE)) OVER g AS sd_SampleEntropy,
           avg(CAST(PermutationEntropy AS DOUBLE)) OVER g AS m_PermutationEntropy, stddev_samp(CAST(PermutationEntropy AS DOUBLE)) OVER g AS sd_PermutationEntropy,
           avg(CAST(Mean AS DOUBLE)) OVER g AS m_Mean, stddev_samp(CAST(Mean AS DOUBLE)) OVER g AS sd_Mean,
           avg(CAST(StdDev AS DOUBLE)) OVER g AS m_StdDev, stddev_samp(CAST(StdDev AS DOUBLE)) OVER g AS sd_StdDev,
           avg(CAST(Median AS DOUBLE)) OVER g AS m_Median, stddev_samp(CAST(Median AS DOUBLE)) OVER g AS sd_Median,
           avg(CAST(Min AS DOUBLE)) OVER g AS m_Min, stddev_samp(CAST(Min AS DOUBLE)) OVER g AS sd_Min,
           avg(CAST(Max AS DOUBLE)) OVER g AS m_Max, stddev_samp(CAST(Max AS DOUBLE)) OVER g AS sd_Max,
           avg(CAST(AvgFirstDiff AS DOUBLE)) OVER g AS m_AvgFirstDiff, stddev_samp(CAST(AvgFirstDiff AS DOUBLE)) OVER g AS sd_AvgFirstDiff,
           avg(CAST(AvgSecDiff AS DOUBLE)) OVER g AS m_AvgSecDiff, stddev_samp(CAST(AvgSecDiff AS DOUBLE)) OVER g AS sd_AvgSecDiff,
           avg(CAST(StdFirstDiff AS DOUBLE)) OVER g AS m_StdFirstDiff, stddev_samp(CAST(StdFirstDiff AS DOUBLE)) OVER g AS sd_StdFirstDiff,
           avg(CAST(StdSecDiff AS DOUBLE)) OVER g AS m_StdSecDiff, stddev_samp(CAST(StdSecDiff AS DOUBLE)) OVER g AS sd_StdSecDiff,
           avg(CAST(CountAbove AS DOUBLE)) OVER g AS m_CountAbove, stddev_samp(CAST(CountAbove AS DOUBLE)) OVER g AS sd_CountAbove,
           avg(CAST(CountBelow AS DOUBLE)) OVER g AS m_CountBelow, stddev_samp(CAST(CountBelow AS DOUBLE)) OVER g AS sd_CountBelow,
           avg(CAST(TotalOutOfRange AS DOUBLE)) OVER g AS m_TotalOutOfRange, stddev_samp(CAST(TotalOutOfRange AS DOUBLE)) OVER g AS sd_TotalOutOfRange
    FROM ft WINDOW g AS (PARTITION BY NumId, split)
), scaled AS (
    SELECT NumId, split, Chunk, DiffPrevious, target, Sex_Female, Sex_Male, Treatment_yes_both, Treatment_yes_long_acting, Treatment_no, Treatment_yes_fast_acting, AgeGroup_50, AgeGroup_60, AgeGroup_70, AgeGroup_40, AgeGroup_30, AgeGroup_80, AgeGroup_90, AgeGroup_10,
           CASE WHEN sd_ShortTermVariance > 1e-12 * (abs(m_ShortTermVariance) + 1) THEN (CAST(ShortTermVariance AS DOUBLE) - m_ShortTermVariance) / sd_ShortTermVariance END AS scaled_ShortTermVariance,
           CASE WHEN sd_LongTermVariance > 1e-12 * (abs(m_LongTermVariance) + 1) THEN (CAST(LongTermVariance AS DOUBLE) - m_LongTermVariance) / sd_LongTermVariance END AS scaled_LongTermVariance,
           CASE WHEN sd_VarianceRatio > 1e-12 * (abs(m_VarianceRatio) + 1) THEN (CAST(VarianceRatio AS DOUBLE) - m_VarianceRatio) / sd_VarianceRatio END AS scaled_VarianceRatio,
           CASE WHEN sd_SampleEntropy > 1e-12 * (abs(m_SampleEntropy) + 1) THEN (CAST(SampleEntropy AS DOUBLE) - m_SampleEntropy) / sd_SampleEntropy END AS scaled_SampleEntropy,
           CASE WHEN sd_PermutationEntropy > 1e-12 * (abs(m_PermutationEntropy) + 1) THEN (CAST(PermutationEntropy AS DOUBLE) - m_PermutationEntropy) / sd_PermutationEntropy END AS scaled_PermutationEntropy,
           CASE WHEN sd_Mean > 1e-12 * (abs(m_Mean) + 1) THEN (CAST(Mean AS DOUBLE) - m_Mean) / sd_Mean END AS scaled_Mean,
           CASE WHEN sd_StdDev > 1e-12 * (abs(m_StdDev) + 1) THEN (CAST(StdDev AS DOUBLE) - m_StdDev) / sd_StdDev END AS scaled_StdDev,
           CASE WHEN sd_Median > 1e-12 * (abs(m_Median) + 1) THEN (CAST(Median AS DOUBLE) - m_Median) / sd_Median END AS scaled_Median,
           CASE WHEN sd_Min > 1e-12 * (abs(m_Min) + 1) THEN (CAST(Min AS DOUBLE) - m_Min) / sd_Min END AS scaled_Min,
           CASE WHEN sd_Max > 1e-12 * (abs(m_Max) + 1) THEN (CAST(Max AS DOUBLE) - m_Max) / sd_Max END AS scaled_Max,
           CASE WHEN sd_AvgFirstDiff > 1e-12 * (abs(m_AvgFirstDiff) + 1) THEN (CAST(AvgFirstDiff AS DOUBLE) - m_AvgFirstDiff) / sd_AvgFirstDiff END AS scaled_AvgFirstDiff,
           CASE WHEN sd_AvgSecDiff > 1e-12 * (abs(m_AvgSecDiff) + 1) THEN (CAST(AvgSecDiff AS DOUBLE) - m_AvgSecDiff) / sd_AvgSecDiff END AS scaled_AvgSecDiff,
           CASE WHEN sd_StdFirstDiff > 1e-12 * (abs(m_StdFirstDiff) + 1) THEN (CAST(StdFirstDiff AS DOUBLE) - m_StdFirstDiff) / sd_StdFirstDiff END AS scaled_StdFirstDiff,
           CASE WHEN sd_StdSecDiff > 1e-12 * (abs(m_StdSecDiff) + 1) THEN (CAST(StdSecDiff AS DOUBLE) - m_StdSecDiff) / sd_StdSecDiff END AS scaled_StdSecDiff,
           CASE WHEN sd_CountAbove > 1e-12 * (abs(m_CountAbove) + 1) THEN (CAST(CountAbove AS DOUBLE) - m_CountAbove) / sd_CountAbove END AS scaled_CountAbove,
           CASE WHEN sd_CountBelow > 1e-12 * (abs(m_CountBelow) + 1) THEN (CAST(CountBelow AS DOUBLE) - m_CountBelow) / sd_CountBelow END AS scaled_CountBelow,
           CASE WHEN sd_TotalOutOfRange > 1e-12 * (abs(m_TotalOutOfRange) + 1) THEN (CAST(TotalOutOfRange AS DOUBLE) - m_TotalOutOfRange) / sd_TotalOutOfRange END AS scaled_TotalOutOfRange
    FROM zs
), v AS (
    SELECT NumId, split, Chunk, [scaled_ShortTermVariance, scaled_LongTermVariance, scaled_VarianceRatio, scaled_SampleEntropy, scaled_PermutationEntropy, scaled_Mean, scaled_StdDev, scaled_Median, scaled_Min, scaled_Max, scaled_AvgFirstDiff, scaled_AvgSecDiff, scaled_StdFirstDiff, scaled_StdSecDiff, scaled_CountAbove, scaled_CountBelow, scaled_TotalOutOfRange, CAST(Sex_Female AS DOUBLE), CAST(Sex_Male AS DOUBLE), CAST(Treatment_yes_both AS DOUBLE), CAST(Treatment_yes_long_acting AS DOUBLE), CAST(Treatment_no AS DOUBLE), CAST(Treatment_yes_fast_acting AS DOUBLE), CAST(AgeGroup_50 AS DOUBLE), CAST(AgeGroup_60 AS DOUBLE), CAST(AgeGroup_70 AS DOUBLE), CAST(AgeGroup_40 AS DOUBLE), CAST(AgeGroup_30 AS DOUBLE), CAST(AgeGroup_80 AS DOUBLE), CAST(AgeGroup_90 AS DOUBLE), CAST(AgeGroup_10 AS DOUBLE)] AS features, DiffPrevious, target FROM scaled
)
SELECT * FROM v WHERE list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
