-- Row count and column count of the survey export.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'survey_responses') AS INTEGER) AS columns
FROM survey_responses
