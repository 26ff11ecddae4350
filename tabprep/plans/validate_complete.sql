-- Narrow-missing answers left per column (salary: NULL only).
SELECT column_name, remaining, remaining = 0 AS clean FROM (
SELECT 'Country' AS column_name, CAST(count(*) FILTER (WHERE ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'DevType' AS column_name, CAST(count(*) FILTER (WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'Employment' AS column_name, CAST(count(*) FILTER (WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'YearsCoding' AS column_name, CAST(count(*) FILTER (WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'Age' AS column_name, CAST(count(*) FILTER (WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'Gender' AS column_name, CAST(count(*) FILTER (WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'JobSatisfaction' AS column_name, CAST(count(*) FILTER (WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'UndergradMajor' AS column_name, CAST(count(*) FILTER (WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'EducationTypes' AS column_name, CAST(count(*) FILTER (WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'LanguageWorkedWith' AS column_name, CAST(count(*) FILTER (WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na'))) AS BIGINT) AS remaining FROM survey_responses
UNION ALL
SELECT 'ConvertedSalary' AS column_name, CAST(count(*) FILTER (WHERE "ConvertedSalary" IS NULL) AS BIGINT) AS remaining FROM survey_responses
)
