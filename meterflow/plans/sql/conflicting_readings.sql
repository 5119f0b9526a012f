-- Appliance instants with two or more watt values (DuckDB).
SELECT appliance_name, recorded_at_timestamp, COUNT(*) AS rows, COUNT(DISTINCT power_consumption_val) AS distinct_watts,
       MIN(power_consumption_val) AS min_watts, MAX(power_consumption_val) AS max_watts
FROM readings GROUP BY 1, 2 HAVING COUNT(DISTINCT power_consumption_val) >= 2
