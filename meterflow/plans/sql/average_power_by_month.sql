-- Mean, least and greatest watts per appliance and month (DuckDB).
SELECT appliance_name, CAST(year(recorded_at_timestamp) AS VARCHAR) || '-' || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month, COUNT(*) AS readings, AVG(power_consumption_val) AS avg_watts,
       MIN(power_consumption_val) AS min_watts, MAX(power_consumption_val) AS max_watts
FROM readings GROUP BY 1, 2
