-- Most frequent non-missing value per column, ties to the smallest.
WITH names AS (SELECT * FROM (VALUES ('JobSatisfaction'), ('Age'), ('Employment'), ('Country')) AS t(column_name)),
counts AS (
  SELECT 'JobSatisfaction' AS column_name, "JobSatisfaction" AS value, count(*) AS n FROM survey_responses WHERE NOT ("JobSatisfaction" IS NULL OR lower(trim(CAST("JobSatisfaction" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "JobSatisfaction"
UNION ALL
  SELECT 'Age' AS column_name, "Age" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Age" IS NULL OR lower(trim(CAST("Age" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Age"
UNION ALL
  SELECT 'Employment' AS column_name, "Employment" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Employment"
UNION ALL
  SELECT 'Country' AS column_name, "Country" AS value, count(*) AS n FROM survey_responses WHERE NOT ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) GROUP BY "Country"
),
best AS (SELECT column_name, value, n FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk FROM counts) WHERE rk = 1)
SELECT names.column_name, best.value AS mode, CAST(COALESCE(best.n, 0) AS BIGINT) AS n FROM names LEFT JOIN best USING (column_name)
