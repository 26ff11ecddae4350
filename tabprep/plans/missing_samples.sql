-- First three distinct broad-missing raw values per column, NULL first, cut to 15 characters.
WITH m AS (
SELECT 'Respondent' AS column_name, v FROM (SELECT DISTINCT CAST("Respondent" AS VARCHAR) AS v FROM survey_responses WHERE ("Respondent" IS NULL OR lower(trim(CAST("Respondent" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Hobby' AS column_name, v FROM (SELECT DISTINCT CAST("Hobby" AS VARCHAR) AS v FROM survey_responses WHERE ("Hobby" IS NULL OR lower(trim(CAST("Hobby" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'OpenSource' AS column_name, v FROM (SELECT DISTINCT CAST("OpenSource" AS VARCHAR) AS v FROM survey_responses WHERE ("OpenSource" IS NULL OR lower(trim(CAST("OpenSource" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Country' AS column_name, v FROM (SELECT DISTINCT CAST("Country" AS VARCHAR) AS v FROM survey_responses WHERE ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Student' AS column_name, v FROM (SELECT DISTINCT CAST("Student" AS VARCHAR) AS v FROM survey_responses WHERE ("Student" IS NULL OR lower(trim(CAST("Student" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Employment' AS column_name, v FROM (SELECT DISTINCT CAST("Employment" AS VARCHAR) AS v FROM survey_responses WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'FormalEducation' AS column_name, v FROM (SELECT DISTINCT CAST("FormalEducation" AS VARCHAR) AS v FROM survey_responses WHERE ("FormalEducation" IS NULL OR lower(trim(CAST("FormalEducation" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'UndergradMajor' AS column_name, v FROM (SELECT DISTINCT CAST("UndergradMajor" AS VARCHAR) AS v FROM survey_responses WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'CompanySize' AS column_name, v FROM (SELECT DISTINCT CAST("CompanySize" AS VARCHAR) AS v FROM survey_responses WHERE ("CompanySize" IS NULL OR lower(trim(CAST("CompanySize" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'DevType' AS column_name, v FROM (SELECT DISTINCT CAST("DevType" AS VARCHAR) AS v FROM survey_responses WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'YearsCoding' AS column_name, v FROM (SELECT DISTINCT CAST("YearsCoding" AS VARCHAR) AS v FROM survey_responses WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'YearsCodingProf' AS column_name, v FROM (SELECT DISTINCT CAST("YearsCodingProf" AS VARCHAR) AS v FROM survey_responses WHERE ("YearsCodingProf" IS NULL OR lower(trim(CAST("YearsCodingProf" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'JobSatisfaction' AS column_name, v FROM (SELECT DISTINCT CAST("JobSatisfaction" AS VARCHAR) AS v FROM survey_responses WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'CareerSatisfaction' AS column_name, v FROM (SELECT DISTINCT CAST("CareerSatisfaction" AS VARCHAR) AS v FROM survey_responses WHERE ("CareerSatisfaction" IS NULL OR lower(trim(CAST("CareerSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Currency' AS column_name, v FROM (SELECT DISTINCT CAST("Currency" AS VARCHAR) AS v FROM survey_responses WHERE ("Currency" IS NULL OR lower(trim(CAST("Currency" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Salary' AS column_name, v FROM (SELECT DISTINCT CAST("Salary" AS VARCHAR) AS v FROM survey_responses WHERE ("Salary" IS NULL OR lower(trim(CAST("Salary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'SalaryType' AS column_name, v FROM (SELECT DISTINCT CAST("SalaryType" AS VARCHAR) AS v FROM survey_responses WHERE ("SalaryType" IS NULL OR lower(trim(CAST("SalaryType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'ConvertedSalary' AS column_name, v FROM (SELECT DISTINCT CAST("ConvertedSalary" AS VARCHAR) AS v FROM survey_responses WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'EducationTypes' AS column_name, v FROM (SELECT DISTINCT CAST("EducationTypes" AS VARCHAR) AS v FROM survey_responses WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'LanguageWorkedWith' AS column_name, v FROM (SELECT DISTINCT CAST("LanguageWorkedWith" AS VARCHAR) AS v FROM survey_responses WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'LanguageDesireNextYear' AS column_name, v FROM (SELECT DISTINCT CAST("LanguageDesireNextYear" AS VARCHAR) AS v FROM survey_responses WHERE ("LanguageDesireNextYear" IS NULL OR lower(trim(CAST("LanguageDesireNextYear" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'DatabaseWorkedWith' AS column_name, v FROM (SELECT DISTINCT CAST("DatabaseWorkedWith" AS VARCHAR) AS v FROM survey_responses WHERE ("DatabaseWorkedWith" IS NULL OR lower(trim(CAST("DatabaseWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'PlatformWorkedWith' AS column_name, v FROM (SELECT DISTINCT CAST("PlatformWorkedWith" AS VARCHAR) AS v FROM survey_responses WHERE ("PlatformWorkedWith" IS NULL OR lower(trim(CAST("PlatformWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'FrameworkWorkedWith' AS column_name, v FROM (SELECT DISTINCT CAST("FrameworkWorkedWith" AS VARCHAR) AS v FROM survey_responses WHERE ("FrameworkWorkedWith" IS NULL OR lower(trim(CAST("FrameworkWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'IDE' AS column_name, v FROM (SELECT DISTINCT CAST("IDE" AS VARCHAR) AS v FROM survey_responses WHERE ("IDE" IS NULL OR lower(trim(CAST("IDE" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'OperatingSystem' AS column_name, v FROM (SELECT DISTINCT CAST("OperatingSystem" AS VARCHAR) AS v FROM survey_responses WHERE ("OperatingSystem" IS NULL OR lower(trim(CAST("OperatingSystem" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Gender' AS column_name, v FROM (SELECT DISTINCT CAST("Gender" AS VARCHAR) AS v FROM survey_responses WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'Age' AS column_name, v FROM (SELECT DISTINCT CAST("Age" AS VARCHAR) AS v FROM survey_responses WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'submitted_at' AS column_name, v FROM (SELECT DISTINCT CAST("submitted_at" AS VARCHAR) AS v FROM survey_responses WHERE ("submitted_at" IS NULL OR lower(trim(CAST("submitted_at" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
UNION ALL
SELECT 'received_at' AS column_name, v FROM (SELECT DISTINCT CAST("received_at" AS VARCHAR) AS v FROM survey_responses WHERE ("received_at" IS NULL OR lower(trim(CAST("received_at" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0')))
)
SELECT column_name, CAST(rk AS INTEGER) AS sample_rank, substring(v, 1, 15) AS sample FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY v ASC NULLS FIRST) AS rk FROM m
) WHERE rk <= 3
