-- Column positions, names, Spark type names and nullability of the export.
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'survey_responses'
