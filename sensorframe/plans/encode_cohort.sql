-- Distinct cohort rows with age group and 0/1 indicators (exact text match).
WITH enc AS (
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
SELECT * FROM enc
