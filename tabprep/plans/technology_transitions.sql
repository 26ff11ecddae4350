-- Respondents per (used language, wanted language) pair and share per used language.
WITH lines AS (
  SELECT "Respondent" AS r, list_distinct(list_filter(string_split("LanguageWorkedWith", ';'), lambda x: x <> '')) AS cur, list_distinct(list_filter(string_split("LanguageDesireNextYear", ';'), lambda x: x <> '')) AS des
  FROM survey_responses WHERE NOT ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')) AND NOT ("LanguageDesireNextYear" IS NULL OR lower(trim(CAST("LanguageDesireNextYear" AS VARCHAR), ' ')) IN ('', 'na'))
),
src AS (SELECT r, unnest(cur) AS from_language, des FROM lines),
pairs AS (SELECT DISTINCT r, from_language, unnest(des) AS to_language FROM src),
per_from AS (SELECT from_language, count(DISTINCT r) AS total FROM src GROUP BY from_language),
per_pair AS (SELECT from_language, to_language, count(*) AS respondents FROM (SELECT DISTINCT * FROM pairs) GROUP BY ALL)
SELECT from_language, to_language, CAST(respondents AS BIGINT) AS respondents, respondents / total AS share FROM per_pair JOIN per_from USING (from_language)
