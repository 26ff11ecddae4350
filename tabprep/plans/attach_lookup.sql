-- Working columns with the peer-group language attached by a left join (NULL keys never match).
WITH lookup AS (
SELECT "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith" AS inferred_language, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY "Country", "DevType", "Employment", "YearsCoding", "Age" ORDER BY n DESC, "LanguageWorkedWith" ASC) AS rk
  FROM (SELECT "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith", count(*) AS n FROM survey_responses WHERE NOT ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Country", "DevType", "Employment", "YearsCoding", "Age", "LanguageWorkedWith")
) WHERE rk = 1
)
SELECT s."Respondent", s."Country", s."DevType", s."Employment", s."YearsCoding", s."Age", s."Gender", s."JobSatisfaction", s."UndergradMajor", s."EducationTypes", s."LanguageWorkedWith", s."ConvertedSalary", l.inferred_language
FROM survey_responses s LEFT JOIN lookup l ON s."Country" = l."Country" AND s."DevType" = l."DevType" AND s."Employment" = l."Employment" AND s."YearsCoding" = l."YearsCoding" AND s."Age" = l."Age"
