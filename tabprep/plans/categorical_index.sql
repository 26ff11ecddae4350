-- Frequency-ordered codes of every non-missing value of the single-choice, range and scale columns.
WITH counts AS (
  SELECT 'Hobby' AS column_name, "Hobby" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Hobby" IS NULL OR lower(trim(CAST("Hobby" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Hobby"
UNION ALL
  SELECT 'OpenSource' AS column_name, "OpenSource" AS value, count(*) AS n FROM survey_responses WHERE NOT ("OpenSource" IS NULL OR lower(trim(CAST("OpenSource" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "OpenSource"
UNION ALL
  SELECT 'Country' AS column_name, "Country" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Country"
UNION ALL
  SELECT 'Student' AS column_name, "Student" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Student" IS NULL OR lower(trim(CAST("Student" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Student"
UNION ALL
  SELECT 'Employment' AS column_name, "Employment" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Employment"
UNION ALL
  SELECT 'FormalEducation' AS column_name, "FormalEducation" AS value, count(*) AS n FROM survey_responses WHERE NOT ("FormalEducation" IS NULL OR lower(trim(CAST("FormalEducation" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "FormalEducation"
UNION ALL
  SELECT 'UndergradMajor' AS column_name, "UndergradMajor" AS value, count(*) AS n FROM survey_responses WHERE NOT ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "UndergradMajor"
UNION ALL
  SELECT 'CompanySize' AS column_name, "CompanySize" AS value, count(*) AS n FROM survey_responses WHERE NOT ("CompanySize" IS NULL OR lower(trim(CAST("CompanySize" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "CompanySize"
UNION ALL
  SELECT 'YearsCoding' AS column_name, "YearsCoding" AS value, count(*) AS n FROM survey_responses WHERE NOT ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "YearsCoding"
UNION ALL
  SELECT 'YearsCodingProf' AS column_name, "YearsCodingProf" AS value, count(*) AS n FROM survey_responses WHERE NOT ("YearsCodingProf" IS NULL OR lower(trim(CAST("YearsCodingProf" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "YearsCodingProf"
UNION ALL
  SELECT 'JobSatisfaction' AS column_name, "JobSatisfaction" AS value, count(*) AS n FROM survey_responses WHERE NOT ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "JobSatisfaction"
UNION ALL
  SELECT 'CareerSatisfaction' AS column_name, "CareerSatisfaction" AS value, count(*) AS n FROM survey_responses WHERE NOT ("CareerSatisfaction" IS NULL OR lower(trim(CAST("CareerSatisfaction" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "CareerSatisfaction"
UNION ALL
  SELECT 'Currency' AS column_name, "Currency" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Currency" IS NULL OR lower(trim(CAST("Currency" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Currency"
UNION ALL
  SELECT 'SalaryType' AS column_name, "SalaryType" AS value, count(*) AS n FROM survey_responses WHERE NOT ("SalaryType" IS NULL OR lower(trim(CAST("SalaryType" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "SalaryType"
UNION ALL
  SELECT 'OperatingSystem' AS column_name, "OperatingSystem" AS value, count(*) AS n FROM survey_responses WHERE NOT ("OperatingSystem" IS NULL OR lower(trim(CAST("OperatingSystem" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "OperatingSystem"
UNION ALL
  SELECT 'Gender' AS column_name, "Gender" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Gender"
UNION ALL
  SELECT 'Age' AS column_name, "Age" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Age"
)
SELECT column_name, value, CAST(n AS BIGINT) AS n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS code FROM counts
