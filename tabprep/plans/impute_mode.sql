-- Narrow-missing values replaced by each column's mode.
SELECT * REPLACE (CASE WHEN ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na')) THEN (SELECT "JobSatisfaction" FROM survey_responses WHERE NOT ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "JobSatisfaction" ORDER BY count(*) DESC, "JobSatisfaction" ASC LIMIT 1) ELSE "JobSatisfaction" END AS "JobSatisfaction", CASE WHEN ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na')) THEN (SELECT "Age" FROM survey_responses WHERE NOT ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Age" ORDER BY count(*) DESC, "Age" ASC LIMIT 1) ELSE "Age" END AS "Age", CASE WHEN ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na')) THEN (SELECT "Employment" FROM survey_responses WHERE NOT ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Employment" ORDER BY count(*) DESC, "Employment" ASC LIMIT 1) ELSE "Employment" END AS "Employment", CASE WHEN ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) THEN (SELECT "Country" FROM survey_responses WHERE NOT ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Country" ORDER BY count(*) DESC, "Country" ASC LIMIT 1) ELSE "Country" END AS "Country") FROM survey_responses
