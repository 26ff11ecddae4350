-- Yearly dollar salary as given, or recovered from local pay by the currency's median rate.
WITH pay AS (
  SELECT "Respondent", received_at, "Currency", CASE WHEN regexp_full_match("ConvertedSalary", '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') AND isfinite(TRY_CAST(trim("ConvertedSalary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) AND TRY_CAST(trim("ConvertedSalary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) > 0 THEN TRY_CAST(trim("ConvertedSalary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS given,
    CASE WHEN NOT ("Currency" IS NULL OR lower(trim("Currency", ' ')) IN ('', 'na')) THEN (CASE WHEN regexp_full_match("Salary", '[ \t\n\r\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*') AND isfinite(TRY_CAST(trim("Salary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) AND TRY_CAST(trim("Salary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) > 0 THEN TRY_CAST(trim("Salary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END) * CASE "SalaryType" WHEN 'Yearly' THEN 1 WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 END END AS local
  FROM survey_responses
),
rates AS (SELECT "Currency", median(local / given) AS rate FROM pay WHERE local IS NOT NULL AND given IS NOT NULL GROUP BY "Currency")
SELECT "Respondent", received_at, coalesce(given, local / rate) AS yearly_usd,
  CASE WHEN given IS NOT NULL THEN 'given' WHEN local / rate IS NOT NULL THEN 'recovered' ELSE 'none' END AS source
FROM pay LEFT JOIN rates USING ("Currency")
