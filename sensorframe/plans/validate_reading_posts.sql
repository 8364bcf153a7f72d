-- Every request with whether it is accepted and the first failed check.
SELECT request_id,
       CASE WHEN GlucoseDisplayTime IS NULL OR Value IS NULL OR Value < 0 OR NumId < 0 THEN false ELSE true END AS accepted,
       CASE WHEN GlucoseDisplayTime IS NULL THEN 'missing_time'
            WHEN Value IS NULL THEN 'missing_value'
            WHEN Value < 0 THEN 'negative_value'
            WHEN NumId < 0 THEN 'negative_id' END AS reject_reason
FROM reading_posts
