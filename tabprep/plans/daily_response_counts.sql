-- Lines and distinct respondents per UTC submission day and country.
SELECT CAST(to_timestamp(floor(epoch_us(submitted_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, "Country", CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT "Respondent") AS BIGINT) AS respondents FROM survey_responses WHERE submitted_at IS NOT NULL GROUP BY ALL
