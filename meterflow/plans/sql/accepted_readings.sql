-- Bronze-typed distinct rows of fully valid deliveries (DuckDB).
WITH d AS (
    SELECT DISTINCT batch_id, received_at, appliance_name, power_consumption_val, recorded_at_timestamp FROM incoming
), v AS (SELECT *, CASE WHEN appliance_name IS NULL THEN 'name_null'
            WHEN length(appliance_name) > 50 AND NOT regexp_full_match(substr(appliance_name, 51), ' +') THEN 'name_too_long'
            WHEN power_consumption_val IS NULL THEN 'watts_null'
            WHEN power_consumption_val NOT BETWEEN -32768 AND 32767 THEN 'watts_out_of_range'
            WHEN recorded_at_timestamp IS NOT NULL AND NOT (regexp_full_match(recorded_at_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(substr(recorded_at_timestamp, 12, 2) AS INTEGER) < 24 AND TRY_CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN 'time_invalid' END AS violation FROM d),
bad AS (SELECT DISTINCT batch_id FROM v WHERE violation IS NOT NULL)
SELECT CASE WHEN length(appliance_name) > 50 THEN substr(appliance_name, 1, 50) ELSE appliance_name END AS appliance_name, CAST(power_consumption_val AS SMALLINT) AS power_consumption_val,
       CASE WHEN recorded_at_timestamp IS NULL THEN received_at ELSE CASE WHEN (regexp_full_match(recorded_at_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(substr(recorded_at_timestamp, 12, 2) AS INTEGER) < 24 AND TRY_CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) END END AS recorded_at_timestamp
FROM v WHERE batch_id NOT IN (SELECT batch_id FROM bad)
