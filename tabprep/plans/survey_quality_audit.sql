-- Broad missing counts, rates and up to three samples of the working columns.
WITH prof AS (
SELECT 'Respondent' AS column_name, CAST(count(*) FILTER (WHERE ("Respondent" IS NULL OR lower(trim(CAST("Respondent" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Respondent" IS NULL OR lower(trim(CAST("Respondent" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Country' AS column_name, CAST(count(*) FILTER (WHERE ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'DevType' AS column_name, CAST(count(*) FILTER (WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Employment' AS column_name, CAST(count(*) FILTER (WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'YearsCoding' AS column_name, CAST(count(*) FILTER (WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Age' AS column_name, CAST(count(*) FILTER (WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Gender' AS column_name, CAST(count(*) FILTER (WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'JobSatisfaction' AS column_name, CAST(count(*) FILTER (WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'UndergradMajor' AS column_name, CAST(count(*) FILTER (WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'EducationTypes' AS column_name, CAST(count(*) FILTER (WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'LanguageWorkedWith' AS column_name, CAST(count(*) FILTER (WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'ConvertedSalary' AS column_name, CAST(count(*) FILTER (WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
),
m AS (
SELECT 'Respondent' AS column_name, v FROM (SELECT DISTINCT CAST("Respondent" AS VARCHAR) AS v FROM survey_responses WHERE ("Respondent" IS NULL OR lower(trim(CAST("Respondent" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Country' AS column_name, v FROM (SELECT DISTINCT CAST("Country" AS VARCHAR) AS v FROM survey_responses WHERE ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'DevType' AS column_name, v FROM (SELECT DISTINCT CAST("DevType" AS VARCHAR) AS v FROM survey_responses WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Employment' AS column_name, v FROM (SELECT DISTINCT CAST("Employment" AS VARCHAR) AS v FROM survey_responses WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'YearsCoding' AS column_name, v FROM (SELECT DISTINCT CAST("YearsCoding" AS VARCHAR) AS v FROM survey_responses WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Age' AS column_name, v FROM (SELECT DISTINCT CAST("Age" AS VARCHAR) AS v FROM survey_responses WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Gender' AS column_name, v FROM (SELECT DISTINCT CAST("Gender" AS VARCHAR) AS v FROM survey_responses WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'JobSatisfaction' AS column_name, v FROM (SELECT DISTINCT CAST("JobSatisfaction" AS VARCHAR) AS v FROM survey_responses WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'UndergradMajor' AS column_name, v FROM (SELECT DISTINCT CAST("UndergradMajor" AS VARCHAR) AS v FROM survey_responses WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'EducationTypes' AS column_name, v FROM (SELECT DISTINCT CAST("EducationTypes" AS VARCHAR) AS v FROM survey_responses WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'LanguageWorkedWith' AS column_name, v FROM (SELECT DISTINCT CAST("LanguageWorkedWith" AS VARCHAR) AS v FROM survey_responses WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'ConvertedSalary' AS column_name, v FROM (SELECT DISTINCT CAST("ConvertedSalary" AS VARCHAR) AS v FROM survey_responses WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
),
ranked AS (SELECT column_name, substring(v, 1, 15) AS sample, row_number() OVER (PARTITION BY column_name ORDER BY v ASC NULLS FIRST) AS rk FROM m),
samples AS (SELECT column_name, list(sample ORDER BY rk) AS samples FROM ranked WHERE rk <= 3 GROUP BY column_name)
SELECT prof.column_name, prof.missing_count, prof.missing_pct, COALESCE(samples.samples, CAST([] AS VARCHAR[])) AS samples
FROM prof LEFT JOIN samples USING (column_name)
