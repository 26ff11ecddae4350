-- Lines scoring above 3 after the mean fill.
WITH imputed AS (SELECT * REPLACE (COALESCE((CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END), (SELECT avg((CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END)) FROM survey_responses)) AS "ConvertedSalary") FROM survey_responses),
st AS (SELECT avg("ConvertedSalary") AS m, stddev_samp("ConvertedSalary") AS sd FROM imputed WHERE isfinite("ConvertedSalary")),
scored AS (SELECT imputed.*, CASE WHEN "ConvertedSalary" IS NULL OR NOT isfinite("ConvertedSalary") THEN NULL WHEN st.sd IS NULL OR st.sd = 0 THEN 0.0 ELSE abs("ConvertedSalary" - st.m) / st.sd END AS zscore FROM imputed, st)
SELECT CAST(count(*) FILTER (WHERE zscore > 3) AS BIGINT) AS n FROM scored
