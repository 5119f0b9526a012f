-- Valid delivered readings that arrived over an hour after they were taken (DuckDB).
WITH v AS (
    SELECT *, CASE WHEN (regexp_full_match(recorded_at_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(substr(recorded_at_timestamp, 12, 2) AS INTEGER) < 24 AND TRY_CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) END AS t FROM incoming
    WHERE (CASE WHEN appliance_name IS NULL THEN 'name_null'
            WHEN length(appliance_name) > 50 AND NOT regexp_full_match(substr(appliance_name, 51), ' +') THEN 'name_too_long'
            WHEN power_consumption_val IS NULL THEN 'watts_null'
            WHEN power_consumption_val NOT BETWEEN -32768 AND 32767 THEN 'watts_out_of_range'
            WHEN recorded_at_timestamp IS NOT NULL AND NOT (regexp_full_match(recorded_at_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(substr(recorded_at_timestamp, 12, 2) AS INTEGER) < 24 AND TRY_CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN 'time_invalid' END) IS NULL AND recorded_at_timestamp IS NOT NULL
)
SELECT batch_id, appliance_name, t AS recorded_at_timestamp, received_at,
       CAST(floor(epoch_us(received_at - t) / 1000000) AS BIGINT) AS lateness_seconds
FROM v WHERE floor(epoch_us(received_at - t) / 1000000) > 3600
