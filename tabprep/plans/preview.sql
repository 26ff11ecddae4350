-- First five lines ordered by respondent and receipt time.
SELECT * FROM survey_responses ORDER BY "Respondent", received_at LIMIT 5
