-- Count, mean, sample deviation, min and max of the valid positive salaries.
SELECT CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END) AS x FROM survey_responses)
