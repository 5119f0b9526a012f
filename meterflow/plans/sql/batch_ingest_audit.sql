-- Per delivery: rows, distinct rows, invalid rows and acceptance (DuckDB).
WITH d AS (
    SELECT batch_id, received_at, appliance_name, power_consumption_val, recorded_at_timestamp, COUNT(*) AS copies
    FROM incoming GROUP BY ALL
), v AS (SELECT *, CASE WHEN appliance_name IS NULL THEN 'name_null'
            WHEN length(appliance_name) > 50 AND NOT regexp_full_match(substr(appliance_name, 51), ' +') THEN 'name_too_long'
            WHEN power_consumption_val IS NULL THEN 'watts_null'
            WHEN power_consumption_val NOT BETWEEN -32768 AND 32767 THEN 'watts_out_of_range'
            WHEN recorded_at_timestamp IS NOT NULL AND NOT (regexp_full_match(recorded_at_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(substr(recorded_at_timestamp, 12, 2) AS INTEGER) < 24 AND TRY_CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN 'time_invalid' END AS violation FROM d)
SELECT batch_id, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, COUNT(violation) AS invalid_rows,
       COUNT(violation) = 0 AS accepted, MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM v GROUP BY 1
