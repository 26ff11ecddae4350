-- Median salary per country and edition, and its change since the country's edition before.
WITH lines AS (
  SELECT DISTINCT survey_year, "Respondent", "Country", "Employment", "DevType", "LanguageWorkedWith", "LanguageDesireNextYear", "DatabaseWorkedWith", "PlatformWorkedWith", "FrameworkWorkedWith", "ConvertedSalary" FROM past_responses WHERE survey_year < 2026
  UNION ALL
  SELECT 2026, "Respondent", "Country", "Employment", "DevType", "LanguageWorkedWith", "LanguageDesireNextYear", "DatabaseWorkedWith", "PlatformWorkedWith", "FrameworkWorkedWith", "ConvertedSalary" FROM (
    SELECT *, row_number() OVER (PARTITION BY "Respondent" ORDER BY received_at DESC) AS rk FROM survey_responses) WHERE rk = 1
),
names AS (SELECT map_from_entries(list((old_answer, current_answer))) AS today FROM answer_renames),
split AS (
  SELECT survey_year, "Respondent",
    CASE WHEN NOT ("Country" IS NULL OR lower(trim("Country", ' ')) IN ('', 'na')) THEN CASE WHEN survey_year < 2026 THEN coalesce(today[trim("Country", ' ')], trim("Country", ' ')) ELSE trim("Country", ' ') END END AS "Country",
    CASE WHEN NOT ("Employment" IS NULL OR lower(trim("Employment", ' ')) IN ('', 'na')) THEN CASE WHEN survey_year < 2026 THEN coalesce(today[trim("Employment", ' ')], trim("Employment", ' ')) ELSE trim("Employment", ' ') END END AS "Employment",
    CASE WHEN NOT ("DevType" IS NULL OR lower(trim("DevType", ' ')) IN ('', 'na')) THEN [CASE WHEN survey_year < 2026 THEN coalesce(today[trim(x, ' ')], trim(x, ' ')) ELSE trim(x, ' ') END FOR x IN string_split("DevType", ';') IF trim(x, ' ') <> ''] END AS "DevType",
    CASE WHEN NOT ("LanguageWorkedWith" IS NULL OR lower(trim("LanguageWorkedWith", ' ')) IN ('', 'na')) THEN [CASE WHEN survey_year < 2026 THEN coalesce(today[trim(x, ' ')], trim(x, ' ')) ELSE trim(x, ' ') END FOR x IN string_split("LanguageWorkedWith", ';') IF trim(x, ' ') <> ''] END AS "LanguageWorkedWith",
    CASE WHEN NOT ("LanguageDesireNextYear" IS NULL OR lower(trim("LanguageDesireNextYear", ' ')) IN ('', 'na')) THEN [CASE WHEN survey_year < 2026 THEN coalesce(today[trim(x, ' ')], trim(x, ' ')) ELSE trim(x, ' ') END FOR x IN string_split("LanguageDesireNextYear", ';') IF trim(x, ' ') <> ''] END AS "LanguageDesireNextYear",
    CASE WHEN NOT ("DatabaseWorkedWith" IS NULL OR lower(trim("DatabaseWorkedWith", ' ')) IN ('', 'na')) THEN [CASE WHEN survey_year < 2026 THEN coalesce(today[trim(x, ' ')], trim(x, ' ')) ELSE trim(x, ' ') END FOR x IN string_split("DatabaseWorkedWith", ';') IF trim(x, ' ') <> ''] END AS "DatabaseWorkedWith",
    CASE WHEN NOT ("PlatformWorkedWith" IS NULL OR lower(trim("PlatformWorkedWith", ' ')) IN ('', 'na')) THEN [CASE WHEN survey_year < 2026 THEN coalesce(today[trim(x, ' ')], trim(x, ' ')) ELSE trim(x, ' ') END FOR x IN string_split("PlatformWorkedWith", ';') IF trim(x, ' ') <> ''] END AS "PlatformWorkedWith",
    CASE WHEN NOT ("FrameworkWorkedWith" IS NULL OR lower(trim("FrameworkWorkedWith", ' ')) IN ('', 'na')) THEN [CASE WHEN survey_year < 2026 THEN coalesce(today[trim(x, ' ')], trim(x, ' ')) ELSE trim(x, ' ') END FOR x IN string_split("FrameworkWorkedWith", ';') IF trim(x, ' ') <> ''] END AS "FrameworkWorkedWith",
    CASE WHEN regexp_full_match("ConvertedSalary", '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') AND isfinite(TRY_CAST(trim("ConvertedSalary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) AND TRY_CAST(trim("ConvertedSalary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) > 0 THEN TRY_CAST(trim("ConvertedSalary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS salary
  FROM lines, names
),
editions AS (
  SELECT survey_year, "Respondent", "Country", "Employment",
    CASE WHEN len("DevType") > 0 THEN [x FOR x, i IN "DevType" IF list_position("DevType", x) = i] END AS "DevType",
    CASE WHEN len("LanguageWorkedWith") > 0 THEN [x FOR x, i IN "LanguageWorkedWith" IF list_position("LanguageWorkedWith", x) = i] END AS "LanguageWorkedWith",
    CASE WHEN len("LanguageDesireNextYear") > 0 THEN [x FOR x, i IN "LanguageDesireNextYear" IF list_position("LanguageDesireNextYear", x) = i] END AS "LanguageDesireNextYear",
    CASE WHEN len("DatabaseWorkedWith") > 0 THEN [x FOR x, i IN "DatabaseWorkedWith" IF list_position("DatabaseWorkedWith", x) = i] END AS "DatabaseWorkedWith",
    CASE WHEN len("PlatformWorkedWith") > 0 THEN [x FOR x, i IN "PlatformWorkedWith" IF list_position("PlatformWorkedWith", x) = i] END AS "PlatformWorkedWith",
    CASE WHEN len("FrameworkWorkedWith") > 0 THEN [x FOR x, i IN "FrameworkWorkedWith" IF list_position("FrameworkWorkedWith", x) = i] END AS "FrameworkWorkedWith",
    salary
  FROM split
),
medians AS (
  SELECT "Country", survey_year, count(*) AS respondents, median(salary) AS median_salary
  FROM editions WHERE "Country" IS NOT NULL AND salary IS NOT NULL GROUP BY ALL
)
SELECT "Country", survey_year, respondents, median_salary,
  100 * (median_salary - lag(median_salary) OVER w) / lag(median_salary) OVER w AS change_pct
FROM medians WINDOW w AS (PARTITION BY "Country" ORDER BY survey_year)
