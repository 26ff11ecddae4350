-- Broad missing rates of the answer columns within each country.
SELECT "Country", 'DevType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'Employment' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'YearsCoding' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'Age' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'Gender' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'JobSatisfaction' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'UndergradMajor' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'EducationTypes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'LanguageWorkedWith' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
UNION ALL
SELECT "Country", 'ConvertedSalary' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) AS BIGINT) AS missing_count, 100.0 * count(*) FILTER (WHERE ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'))) / count(*) AS missing_pct FROM survey_responses GROUP BY "Country"
