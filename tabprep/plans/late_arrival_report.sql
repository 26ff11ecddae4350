-- Per UTC submission day: lines, lines over an hour late, worst delay in whole seconds.
SELECT day, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE d > 3600) AS BIGINT) AS late_lines, CAST(max(d) AS BIGINT) AS max_delay_seconds
FROM (SELECT CAST(to_timestamp(floor(epoch_us(submitted_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT) AS d FROM survey_responses WHERE submitted_at IS NOT NULL)
GROUP BY day
