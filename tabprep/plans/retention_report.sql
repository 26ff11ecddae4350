-- Rows kept by raw, distinct, critical and language-known stages.
WITH d AS (SELECT DISTINCT * FROM survey_responses),
c AS (SELECT * FROM d WHERE NOT ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) AND NOT ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na')) AND NOT ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na'))),
k AS (SELECT * FROM c WHERE "LanguageWorkedWith" IS NOT NULL AND "LanguageWorkedWith" <> 'Unknown'),
n AS (SELECT (SELECT count(*) FROM survey_responses) AS a, (SELECT count(*) FROM d) AS b, (SELECT count(*) FROM c) AS c, (SELECT count(*) FROM k) AS k)
SELECT 'raw' AS stage, 1 AS stage_order, CAST(a AS BIGINT) AS rows_left, CAST(0 AS BIGINT) AS rows_removed, 100.0 * a / NULLIF(a, 0) AS pct_kept FROM n
UNION ALL SELECT 'distinct', 2, b, a - b, 100.0 * b / NULLIF(a, 0) FROM n
UNION ALL SELECT 'critical', 3, c, b - c, 100.0 * c / NULLIF(a, 0) FROM n
UNION ALL SELECT 'language_known', 4, k, c - k, 100.0 * k / NULLIF(a, 0) FROM n
