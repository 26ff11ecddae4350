-- Narrow-missing values of four columns replaced by constants.
SELECT * REPLACE (CASE WHEN ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na')) THEN 'Unknown' ELSE "EducationTypes" END AS "EducationTypes", CASE WHEN ("UndergradMajor" IS NULL OR lower(trim(CAST("UndergradMajor" AS VARCHAR), ' ')) IN ('', 'na')) THEN 'Unknown' ELSE "UndergradMajor" END AS "UndergradMajor", CASE WHEN ("Gender" IS NULL OR lower(trim(CAST("Gender" AS VARCHAR), ' ')) IN ('', 'na')) THEN 'Unknown' ELSE "Gender" END AS "Gender", CASE WHEN ("YearsCoding" IS NULL OR lower(trim(CAST("YearsCoding" AS VARCHAR), ' ')) IN ('', 'na')) THEN '0-2 years' ELSE "YearsCoding" END AS "YearsCoding") FROM survey_responses
