-- Events scoring above 3 sample deviations from the mean of finite values.
WITH st AS (SELECT avg(value) AS m, stddev_samp(value) AS sd FROM events WHERE isfinite(value)),
scored AS (SELECT event_id, value, CASE WHEN value IS NULL OR NOT isfinite(value) THEN NULL WHEN st.sd IS NULL OR st.sd = 0 THEN 0.0 ELSE abs(value - st.m) / st.sd END AS zscore FROM events, st)
SELECT event_id, value, zscore FROM scored WHERE zscore > 3
