-- Invalid salaries replaced by the mean of the valid positive ones.
SELECT * REPLACE (COALESCE((CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END), (SELECT avg((CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END)) FROM survey_responses)) AS "ConvertedSalary") FROM survey_responses
