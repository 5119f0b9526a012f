-- Each delivered row with its reading time (DuckDB).
SELECT batch_id, received_at, appliance_name, power_consumption_val,
       CASE WHEN recorded_at_timestamp IS NULL THEN received_at ELSE CASE WHEN (regexp_full_match(recorded_at_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(substr(recorded_at_timestamp, 12, 2) AS INTEGER) < 24 AND TRY_CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) END END AS recorded_at
FROM incoming
