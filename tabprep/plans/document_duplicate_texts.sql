-- Surplus identical document texts, NULL one value.
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT text FROM documents)) AS BIGINT) AS surplus FROM documents
