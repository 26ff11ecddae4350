-- Lines, imputed salaries and mean salary per country after the critical drop and mean fill.
WITH s1 AS (SELECT * FROM survey_responses WHERE NOT ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) AND NOT ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na')) AND NOT ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na'))),
fit AS (SELECT avg((CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END)) AS m FROM s1)
SELECT "Country", CAST(count(*) AS BIGINT) AS respondents, CAST(count(*) FILTER (WHERE (CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END) IS NULL) AS BIGINT) AS imputed,
       avg(COALESCE((CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END), fit.m)) AS mean_salary
FROM s1, fit GROUP BY "Country"
