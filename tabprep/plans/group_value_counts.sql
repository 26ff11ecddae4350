-- Language answer counts per peer group.
SELECT "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith", CAST(count(*) AS BIGINT) AS n FROM survey_responses WHERE NOT ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith"
