-- Lines that are not late (stamped and received within 48 hours).
SELECT * FROM survey_responses WHERE NOT (submitted_at IS NULL OR epoch_us(received_at) - epoch_us(submitted_at) > CAST(172800000000 AS BIGINT))
