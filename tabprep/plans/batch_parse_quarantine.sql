-- Batch lines that cannot be typed, with the first reason that applies.
SELECT source_file, "Respondent", submitted_at, reason FROM (
  SELECT *, CASE WHEN "Respondent" IS NULL AND "Hobby" IS NULL AND "Country" IS NULL AND "DevType" IS NULL AND "Employment" IS NULL AND "YearsCoding" IS NULL AND "Age" IS NULL AND "Gender" IS NULL AND "JobSatisfaction" IS NULL AND "UndergradMajor" IS NULL AND "EducationTypes" IS NULL AND "LanguageWorkedWith" IS NULL AND "LanguageDesireNextYear" IS NULL AND "ConvertedSalary" IS NULL AND "submitted_at" IS NULL THEN 'blank'
  WHEN "Respondent" = 'Respondent' THEN 'header'
  WHEN "Respondent" IS NULL OR NOT regexp_full_match(trim("Respondent", ' '), '[0-9]{1,18}') THEN 'bad_respondent'
  WHEN (CASE
  WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(submitted_at, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(submitted_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(submitted_at, '%d/%m/%Y %H:%M')
END) IS NULL THEN 'bad_timestamp' END AS reason FROM response_batches) WHERE reason IS NOT NULL
