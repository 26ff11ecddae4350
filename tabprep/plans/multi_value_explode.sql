-- One row per line, multi-answer column and kept piece, with its position.
SELECT "Respondent", received_at, 'DevType' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("DevType", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na')))
UNION ALL
SELECT "Respondent", received_at, 'EducationTypes' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("EducationTypes", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("EducationTypes" IS NULL OR lower(trim(CAST("EducationTypes" AS VARCHAR), ' ')) IN ('', 'na')))
UNION ALL
SELECT "Respondent", received_at, 'LanguageWorkedWith' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("LanguageWorkedWith", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("LanguageWorkedWith" IS NULL OR lower(trim(CAST("LanguageWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')))
UNION ALL
SELECT "Respondent", received_at, 'LanguageDesireNextYear' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("LanguageDesireNextYear", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("LanguageDesireNextYear" IS NULL OR lower(trim(CAST("LanguageDesireNextYear" AS VARCHAR), ' ')) IN ('', 'na')))
UNION ALL
SELECT "Respondent", received_at, 'DatabaseWorkedWith' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("DatabaseWorkedWith", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("DatabaseWorkedWith" IS NULL OR lower(trim(CAST("DatabaseWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')))
UNION ALL
SELECT "Respondent", received_at, 'PlatformWorkedWith' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("PlatformWorkedWith", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("PlatformWorkedWith" IS NULL OR lower(trim(CAST("PlatformWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')))
UNION ALL
SELECT "Respondent", received_at, 'FrameworkWorkedWith' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("FrameworkWorkedWith", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("FrameworkWorkedWith" IS NULL OR lower(trim(CAST("FrameworkWorkedWith" AS VARCHAR), ' ')) IN ('', 'na')))
UNION ALL
SELECT "Respondent", received_at, 'IDE' AS column_name, unnest(l) AS answer, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM (SELECT "Respondent", received_at, list_filter(string_split("IDE", ';'), lambda x: x <> '') AS l FROM survey_responses WHERE NOT ("IDE" IS NULL OR lower(trim(CAST("IDE" AS VARCHAR), ' ')) IN ('', 'na')))
