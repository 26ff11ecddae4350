-- Valid batch lines merged into the latest export line per respondent; newer submissions win.
WITH base AS (
  SELECT "Respondent", "Hobby", "Country", "DevType", "Employment", "YearsCoding", "Age", "Gender", "JobSatisfaction", "UndergradMajor", "EducationTypes", "LanguageWorkedWith", "LanguageDesireNextYear", "ConvertedSalary", CAST(submitted_at AS TIMESTAMPTZ) AS submitted_at FROM (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY "Respondent" ORDER BY received_at DESC) AS rk FROM survey_responses) WHERE rk = 1)
),
typed AS (
  SELECT DISTINCT source_file, CAST(trim("Respondent", ' ') AS BIGINT) AS "Respondent", "Hobby", "Country", "DevType", "Employment", "YearsCoding", "Age", "Gender", "JobSatisfaction", "UndergradMajor", "EducationTypes", "LanguageWorkedWith", "LanguageDesireNextYear", "ConvertedSalary",
         CAST(timezone('UTC', (CASE
  WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(submitted_at, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(submitted_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(submitted_at, '%d/%m/%Y %H:%M')
END)) AS TIMESTAMPTZ) AS submitted_at
  FROM response_batches WHERE (CASE WHEN "Respondent" IS NULL AND "Hobby" IS NULL AND "Country" IS NULL AND "DevType" IS NULL AND "Employment" IS NULL AND "YearsCoding" IS NULL AND "Age" IS NULL AND "Gender" IS NULL AND "JobSatisfaction" IS NULL AND "UndergradMajor" IS NULL AND "EducationTypes" IS NULL AND "LanguageWorkedWith" IS NULL AND "LanguageDesireNextYear" IS NULL AND "ConvertedSalary" IS NULL AND "submitted_at" IS NULL THEN 'blank'
  WHEN "Respondent" = 'Respondent' THEN 'header'
  WHEN "Respondent" IS NULL OR NOT regexp_full_match(trim("Respondent", ' '), '[0-9]{1,18}') THEN 'bad_respondent'
  WHEN (CASE
  WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match(submitted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(submitted_at, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(submitted_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(submitted_at, '%d/%m/%Y %H:%M')
END) IS NULL THEN 'bad_timestamp' END) IS NULL
),
best AS (
  SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY "Respondent" ORDER BY submitted_at DESC, source_file ASC NULLS FIRST, "Hobby" ASC NULLS FIRST, "Country" ASC NULLS FIRST, "DevType" ASC NULLS FIRST, "Employment" ASC NULLS FIRST, "YearsCoding" ASC NULLS FIRST, "Age" ASC NULLS FIRST, "Gender" ASC NULLS FIRST, "JobSatisfaction" ASC NULLS FIRST, "UndergradMajor" ASC NULLS FIRST, "EducationTypes" ASC NULLS FIRST, "LanguageWorkedWith" ASC NULLS FIRST, "LanguageDesireNextYear" ASC NULLS FIRST, "ConvertedSalary" ASC NULLS FIRST) AS rk FROM typed) WHERE rk = 1
)
SELECT COALESCE(b."Respondent", u."Respondent") AS "Respondent",
  CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."Hobby" ELSE b."Hobby" END AS "Hobby", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."Country" ELSE b."Country" END AS "Country", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."DevType" ELSE b."DevType" END AS "DevType", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."Employment" ELSE b."Employment" END AS "Employment", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."YearsCoding" ELSE b."YearsCoding" END AS "YearsCoding", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."Age" ELSE b."Age" END AS "Age", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."Gender" ELSE b."Gender" END AS "Gender", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."JobSatisfaction" ELSE b."JobSatisfaction" END AS "JobSatisfaction", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."UndergradMajor" ELSE b."UndergradMajor" END AS "UndergradMajor", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."EducationTypes" ELSE b."EducationTypes" END AS "EducationTypes", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."LanguageWorkedWith" ELSE b."LanguageWorkedWith" END AS "LanguageWorkedWith", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."LanguageDesireNextYear" ELSE b."LanguageDesireNextYear" END AS "LanguageDesireNextYear", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."ConvertedSalary" ELSE b."ConvertedSalary" END AS "ConvertedSalary", CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN u."submitted_at" ELSE b."submitted_at" END AS "submitted_at",
  CASE WHEN u."Respondent" IS NOT NULL AND (b."Respondent" IS NULL OR b.submitted_at IS NULL OR u.submitted_at > b.submitted_at) THEN 'batch' ELSE 'export' END AS origin
FROM base b FULL OUTER JOIN best u ON b."Respondent" = u."Respondent"
