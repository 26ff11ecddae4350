-- On-time lines per country and one-hour window of submission time.
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, "Country", CAST(count(*) AS BIGINT) AS lines
FROM (SELECT to_timestamp(floor(epoch_us(submitted_at) / 3600000000) * 3600) AS ws, "Country" FROM survey_responses WHERE NOT (submitted_at IS NULL OR epoch_us(received_at) - epoch_us(submitted_at) > CAST(172800000000 AS BIGINT))) GROUP BY ALL
