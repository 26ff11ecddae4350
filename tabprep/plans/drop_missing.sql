-- Lines with country, role and employment present (narrow test).
SELECT * FROM survey_responses WHERE NOT ("Country" IS NULL OR lower(trim(CAST("Country" AS VARCHAR), ' ')) IN ('', 'na')) AND NOT ("DevType" IS NULL OR lower(trim(CAST("DevType" AS VARCHAR), ' ')) IN ('', 'na')) AND NOT ("Employment" IS NULL OR lower(trim(CAST("Employment" AS VARCHAR), ' ')) IN ('', 'na'))
