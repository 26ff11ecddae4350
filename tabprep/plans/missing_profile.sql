-- Broad missing count and percentage per column.
SELECT 'Respondent' AS column_name, CAST(count(*) FILTER (WHERE ("Respondent" IS NULL OR lower(trim(CAST("Respondent" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Respondent" IS NULL OR lower(trim(CAST("Respondent" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Hobby' AS column_name, CAST(count(*) FILTER (WHERE ("Hobby" IS NULL OR lower(trim(CAST("Hobby" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Hobby" IS NULL OR lower(trim(CAST("Hobby" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'OpenSource' AS column_name, CAST(count(*) FILTER (WHERE ("OpenSource" IS NULL OR lower(trim(CAST("OpenSource" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("OpenSource" IS NULL OR lower(trim(CAST("OpenSource" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Country' AS column_name, CAST(count(*) FILTER (WHERE ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Student' AS column_name, CAST(count(*) FILTER (WHERE ("Student" IS NULL OR lower(trim(CAST("Student" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Student" IS NULL OR lower(trim(CAST("Student" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Employment' AS column_name, CAST(count(*) FILTER (WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'FormalEducation' AS column_name, CAST(count(*) FILTER (WHERE ("FormalEducation" IS NULL OR lower(trim(CAST("FormalEducation" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("FormalEducation" IS NULL OR lower(trim(CAST("FormalEducation" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'UndergradMajor' AS column_name, CAST(count(*) FILTER (WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'CompanySize' AS column_name, CAST(count(*) FILTER (WHERE ("CompanySize" IS NULL OR lower(trim(CAST("CompanySize" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("CompanySize" IS NULL OR lower(trim(CAST("CompanySize" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'DevType' AS column_name, CAST(count(*) FILTER (WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'YearsCoding' AS column_name, CAST(count(*) FILTER (WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'YearsCodingProf' AS column_name, CAST(count(*) FILTER (WHERE ("YearsCodingProf" IS NULL OR lower(trim(CAST("YearsCodingProf" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("YearsCodingProf" IS NULL OR lower(trim(CAST("YearsCodingProf" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'JobSatisfaction' AS column_name, CAST(count(*) FILTER (WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'CareerSatisfaction' AS column_name, CAST(count(*) FILTER (WHERE ("CareerSatisfaction" IS NULL OR lower(trim(CAST("CareerSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("CareerSatisfaction" IS NULL OR lower(trim(CAST("CareerSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Currency' AS column_name, CAST(count(*) FILTER (WHERE ("Currency" IS NULL OR lower(trim(CAST("Currency" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Currency" IS NULL OR lower(trim(CAST("Currency" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Salary' AS column_name, CAST(count(*) FILTER (WHERE ("Salary" IS NULL OR lower(trim(CAST("Salary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Salary" IS NULL OR lower(trim(CAST("Salary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'SalaryType' AS column_name, CAST(count(*) FILTER (WHERE ("SalaryType" IS NULL OR lower(trim(CAST("SalaryType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("SalaryType" IS NULL OR lower(trim(CAST("SalaryType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'ConvertedSalary' AS column_name, CAST(count(*) FILTER (WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'EducationTypes' AS column_name, CAST(count(*) FILTER (WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'LanguageWorkedWith' AS column_name, CAST(count(*) FILTER (WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'LanguageDesireNextYear' AS column_name, CAST(count(*) FILTER (WHERE ("LanguageDesireNextYear" IS NULL OR lower(trim(CAST("LanguageDesireNextYear" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("LanguageDesireNextYear" IS NULL OR lower(trim(CAST("LanguageDesireNextYear" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'DatabaseWorkedWith' AS column_name, CAST(count(*) FILTER (WHERE ("DatabaseWorkedWith" IS NULL OR lower(trim(CAST("DatabaseWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("DatabaseWorkedWith" IS NULL OR lower(trim(CAST("DatabaseWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'PlatformWorkedWith' AS column_name, CAST(count(*) FILTER (WHERE ("PlatformWorkedWith" IS NULL OR lower(trim(CAST("PlatformWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("PlatformWorkedWith" IS NULL OR lower(trim(CAST("PlatformWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'FrameworkWorkedWith' AS column_name, CAST(count(*) FILTER (WHERE ("FrameworkWorkedWith" IS NULL OR lower(trim(CAST("FrameworkWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("FrameworkWorkedWith" IS NULL OR lower(trim(CAST("FrameworkWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'IDE' AS column_name, CAST(count(*) FILTER (WHERE ("IDE" IS NULL OR lower(trim(CAST("IDE" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("IDE" IS NULL OR lower(trim(CAST("IDE" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'OperatingSystem' AS column_name, CAST(count(*) FILTER (WHERE ("OperatingSystem" IS NULL OR lower(trim(CAST("OperatingSystem" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("OperatingSystem" IS NULL OR lower(trim(CAST("OperatingSystem" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Gender' AS column_name, CAST(count(*) FILTER (WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'Age' AS column_name, CAST(count(*) FILTER (WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'submitted_at' AS column_name, CAST(count(*) FILTER (WHERE ("submitted_at" IS NULL OR lower(trim(CAST("submitted_at" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("submitted_at" IS NULL OR lower(trim(CAST("submitted_at" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
UNION ALL
SELECT 'received_at' AS column_name, CAST(count(*) FILTER (WHERE ("received_at" IS NULL OR lower(trim(CAST("received_at" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("received_at" IS NULL OR lower(trim(CAST("received_at" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / NULLIF(count(*), 0) AS missing_pct FROM survey_responses
