-- Readings, first and last time, months and watt range per appliance (DuckDB).
SELECT appliance_name, COUNT(*) AS readings, MIN(recorded_at_timestamp) AS first_reading,
       MAX(recorded_at_timestamp) AS last_reading, COUNT(DISTINCT CAST(year(recorded_at_timestamp) AS VARCHAR) || '-' || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0')) AS active_months,
       MIN(power_consumption_val) AS min_watts, MAX(power_consumption_val) AS max_watts
FROM readings GROUP BY 1
