-- One line per respondent, the most recently received.
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY "Respondent" ORDER BY received_at DESC) AS rk FROM survey_responses) WHERE rk = 1
