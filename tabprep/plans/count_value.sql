-- Lines whose language answer is exactly 'Unknown'.
SELECT CAST(count(*) FILTER (WHERE "LanguageWorkedWith" = 'Unknown') AS BIGINT) AS n FROM survey_responses
