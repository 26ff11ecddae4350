-- Valid salaries of on-time lines in six-hour windows sliding every hour.
SELECT ws AS window_start, ws + INTERVAL 6 HOUR AS window_end, CAST(count(*) AS BIGINT) AS n, avg(s) AS mean_salary FROM (
  SELECT to_timestamp(floor(epoch_us(submitted_at) / 3600000000) * 3600) - to_seconds(CAST(k * 3600 AS BIGINT)) AS ws, s FROM (
    SELECT submitted_at, (CASE WHEN isfinite((CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) > 0 THEN (CASE WHEN regexp_full_match(CAST("ConvertedSalary" AS VARCHAR), '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') THEN TRY_CAST(trim(CAST("ConvertedSalary" AS VARCHAR), ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) END) AS s FROM survey_responses WHERE NOT (submitted_at IS NULL OR epoch_us(received_at) - epoch_us(submitted_at) > CAST(172800000000 AS BIGINT))) , range(0, 6) AS t(k)
  WHERE s IS NOT NULL)
GROUP BY ws
