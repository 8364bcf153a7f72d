-- One-hot arrays per cohort subject without the last category.
WITH c AS (
    SELECT DISTINCT *, CAST(CAST(floor(Age / 10.0) * 10 AS INTEGER) AS VARCHAR) AS AgeGroup FROM cohort
), long AS (
    SELECT 'Gender' AS col, Gender AS value FROM c
    UNION ALL SELECT 'Treatment', Treatment FROM c
    UNION ALL SELECT 'AgeGroup', AgeGroup FROM c
), cnt AS (
    SELECT col, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), idx AS (
    SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY n DESC, value ASC) - 1 AS i,
           count(*) OVER (PARTITION BY col) AS k
    FROM cnt
), ks AS (SELECT col, max(k) AS k FROM idx GROUP BY col)
SELECT c.NumId, c.UserId,
       list_transform(range((SELECT k FROM ks WHERE col = 'Gender') - 1),
                      lambda x: CASE WHEN x = g.i THEN 1.0 ELSE 0.0 END) AS sex_vec,
       list_transform(range((SELECT k FROM ks WHERE col = 'Treatment') - 1),
                      lambda x: CASE WHEN x = t.i THEN 1.0 ELSE 0.0 END) AS treatment_vec,
       list_transform(range((SELECT k FROM ks WHERE col = 'AgeGroup') - 1),
                      lambda x: CASE WHEN x = a.i THEN 1.0 ELSE 0.0 END) AS age_group_vec
FROM c
LEFT JOIN idx g ON g.col = 'Gender' AND g.value = c.Gender
LEFT JOIN idx t ON t.col = 'Treatment' AND t.value = c.Treatment
LEFT JOIN idx a ON a.col = 'AgeGroup' AND a.value = c.AgeGroup
