-- Surplus identical lines (NULLs equal).
SELECT CAST((SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS BIGINT) AS surplus
