-- Category values numbered by falling frequency, then text.
WITH c AS (SELECT DISTINCT * FROM cohort), long AS (
    SELECT 'Gender' AS "column", Gender AS value FROM c
    UNION ALL SELECT 'Treatment', Treatment FROM c
    UNION ALL SELECT 'AgeGroup', CAST(CAST(floor(Age / 10.0) * 10 AS INTEGER) AS VARCHAR) FROM c
), cnt AS (
    SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", value, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS idx
FROM cnt
