-- Ten most frequent raw country values, ties NULL first then smallest.
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS FIRST) AS INTEGER) AS rank FROM (
  SELECT "Country" AS value, CAST(count(*) AS BIGINT) AS n FROM survey_responses GROUP BY "Country"
  ORDER BY n DESC, value ASC NULLS FIRST LIMIT 10)
