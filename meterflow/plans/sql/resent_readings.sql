-- Readings stored more than once (DuckDB).
SELECT appliance_name, recorded_at_timestamp, power_consumption_val, COUNT(*) AS copies,
       COUNT(DISTINCT id) AS distinct_ids, MIN(id) AS first_id, CAST(5 * (COUNT(*) - 1) AS BIGINT) AS extra_minutes
FROM readings GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
