-- Every subject of the export with its raw row count and whether the cohort knows it.
SELECT PatientId, CAST(count(*) AS BIGINT) AS raw_rows,
       PatientId IN (SELECT UserId FROM cohort WHERE UserId IS NOT NULL) AS in_cohort
FROM glucose_records WHERE PatientId IS NOT NULL GROUP BY PatientId
