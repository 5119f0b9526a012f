-- Missing, short and invalid batches per gateway (DuckDB).
WITH d AS (
    SELECT DISTINCT batch_id, received_at, appliance_name, power_consumption_val, recorded_at_timestamp FROM incoming
), v AS (
    SELECT *, CASE WHEN appliance_name IS NULL THEN 'name_null'
            WHEN length(appliance_name) > 50 AND NOT regexp_full_match(substr(appliance_name, 51), ' +') THEN 'name_too_long'
            WHEN power_consumption_val IS NULL THEN 'watts_null'
            WHEN power_consumption_val NOT BETWEEN -32768 AND 32767 THEN 'watts_out_of_range'
            WHEN recorded_at_timestamp IS NOT NULL AND NOT (regexp_full_match(recorded_at_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(substr(recorded_at_timestamp, 12, 2) AS INTEGER) < 24 AND TRY_CAST(replace(recorded_at_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN 'time_invalid' END AS violation FROM d
), b AS (
    SELECT batch_id, COUNT(*) AS n, COUNT(violation) AS bad, MIN(received_at) FILTER (violation IS NOT NULL) AS first_bad
    FROM v GROUP BY batch_id
)
SELECT gateway_id, COUNT(a.batch_id) AS announced_batches, COUNT(*) FILTER (b.batch_id IS NULL) AS missing_batches,
       CAST(COALESCE(SUM(greatest(a.rows_sent - b.n, 0)) FILTER (a.batch_id IS NOT NULL AND b.batch_id IS NOT NULL), 0) AS BIGINT) AS lost_rows,
       COUNT(*) FILTER (b.bad > 0) AS rejected_batches, CAST(COALESCE(SUM(b.bad), 0) AS BIGINT) AS invalid_rows,
       MIN(b.first_bad) AS first_invalid_at
FROM deliveries a FULL JOIN b ON a.batch_id = b.batch_id GROUP BY gateway_id
