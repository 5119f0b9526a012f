-- Watt-hours of continuous readings per appliance and month (DuckDB).
WITH f AS (
    SELECT *,
           LAG(recorded_at_timestamp) OVER (
               PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS previous_timestamp,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
               || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
), c AS (
    SELECT *, recorded_at_timestamp - previous_timestamp <= INTERVAL 6 MINUTE AS is_continuous FROM f
)
SELECT appliance_name, year_month,
       COUNT(*) FILTER (WHERE is_continuous) AS continuous_readings,
       SUM(CASE WHEN is_continuous THEN power_consumption_val * 5.0 / 60.0 END) AS energy_wh
FROM c GROUP BY 1, 2
