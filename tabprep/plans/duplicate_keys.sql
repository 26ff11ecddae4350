-- Respondent numbers on more than one line.
SELECT "Respondent", CAST(count(*) AS BIGINT) AS n FROM survey_responses GROUP BY "Respondent" HAVING count(*) > 1
