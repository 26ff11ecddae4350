-- Most frequent language answer per peer group.
SELECT "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith" AS inferred_language, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY "Country", "DevType", "Employment", "YearsCoding", "Age" ORDER BY n DESC, "LanguageWorkedWith" ASC) AS rk
  FROM (SELECT "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith", count(*) AS n FROM survey_responses WHERE NOT ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith")
) WHERE rk = 1
