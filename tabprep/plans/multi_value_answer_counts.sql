-- Lines listing each answer of each multi-answer column, and share of answering lines.
WITH lines AS (
  SELECT 'DevType' AS column_name, list_distinct(list_filter(string_split("DevType", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na'))
UNION ALL
  SELECT 'EducationTypes' AS column_name, list_distinct(list_filter(string_split("EducationTypes", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na'))
UNION ALL
  SELECT 'LanguageWorkedWith' AS column_name, list_distinct(list_filter(string_split("LanguageWorkedWith", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na'))
UNION ALL
  SELECT 'LanguageDesireNextYear' AS column_name, list_distinct(list_filter(string_split("LanguageDesireNextYear", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("LanguageDesireNextYear" IS NULL OR lower(trim(CAST("LanguageDesireNextYear" AS VARCHAR), ' ')) IN ('', 'na'))
UNION ALL
  SELECT 'DatabaseWorkedWith' AS column_name, list_distinct(list_filter(string_split("DatabaseWorkedWith", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("DatabaseWorkedWith" IS NULL OR lower(trim(CAST("DatabaseWorkedWith" AS VARCHAR), ' ')) IN ('', 'na'))
UNION ALL
  SELECT 'PlatformWorkedWith' AS column_name, list_distinct(list_filter(string_split("PlatformWorkedWith", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("PlatformWorkedWith" IS NULL OR lower(trim(CAST("PlatformWorkedWith" AS VARCHAR), ' ')) IN ('', 'na'))
UNION ALL
  SELECT 'FrameworkWorkedWith' AS column_name, list_distinct(list_filter(string_split("FrameworkWorkedWith", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("FrameworkWorkedWith" IS NULL OR lower(trim(CAST("FrameworkWorkedWith" AS VARCHAR), ' ')) IN ('', 'na'))
UNION ALL
  SELECT 'IDE' AS column_name, list_distinct(list_filter(string_split("IDE", ';'), lambda x: x <> '')) AS l FROM survey_responses WHERE NOT ("IDE" IS NULL OR lower(trim(CAST("IDE" AS VARCHAR), ' ')) IN ('', 'na'))
),
answering AS (SELECT column_name, count(*) AS total FROM lines GROUP BY column_name),
counts AS (SELECT column_name, answer, count(*) AS n FROM (SELECT column_name, unnest(l) AS answer FROM lines) GROUP BY column_name, answer)
SELECT counts.column_name, answer, CAST(n AS BIGINT) AS lines, n / total AS share FROM counts JOIN answering USING (column_name)
