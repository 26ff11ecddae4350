-- Lines whose language answer is not exactly 'Unknown' (NULL dropped).
SELECT * FROM survey_responses WHERE "LanguageWorkedWith" <> 'Unknown'
