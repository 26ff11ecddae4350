-- First line received per respondent.
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY "Respondent" ORDER BY received_at ASC) AS rk FROM survey_responses) WHERE rk = 1
