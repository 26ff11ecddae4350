-- Narrow missing flag per answer column and line.
SELECT "Respondent", received_at, ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) AS "Country_missing", ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na')) AS "DevType_missing", ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na')) AS "Employment_missing", ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na')) AS "YearsCoding_missing", ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na')) AS "Age_missing", ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na')) AS "Gender_missing", ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na')) AS "JobSatisfaction_missing", ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na')) AS "UndergradMajor_missing", ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na')) AS "EducationTypes_missing", ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')) AS "LanguageWorkedWith_missing", ("ConvertedSalary" IS NULL OR lower(trim(CAST("ConvertedSalary" AS VARCHAR), ' ')) IN ('', 'na')) AS "ConvertedSalary_missing" FROM survey_responses
