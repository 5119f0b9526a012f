-- Appliances silent for over a day before the newest reading (DuckDB).
WITH l AS (SELECT appliance_name, MAX(recorded_at_timestamp) AS last_reading FROM readings GROUP BY 1),
a AS (SELECT MAX(recorded_at_timestamp) AS as_of FROM readings)
SELECT appliance_name, last_reading, CAST(floor(epoch_us(as_of - last_reading) / 3600000000) AS BIGINT) AS hours_silent
FROM l, a WHERE as_of - last_reading > INTERVAL 24 HOUR
