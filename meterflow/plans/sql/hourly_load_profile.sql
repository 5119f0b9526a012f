-- Typical draw by hour of day per appliance kind (DuckDB).
SELECT a.kind, CAST(hour(x.recorded_at_timestamp) AS INTEGER) AS hour_of_day, COUNT(*) AS readings,
       COUNT(DISTINCT x.appliance_name) AS appliances, AVG(x.power_consumption_val) AS avg_watts
FROM readings AS x LEFT JOIN appliances AS a USING (appliance_name) GROUP BY 1, 2
