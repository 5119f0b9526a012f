-- Per appliance: readings, runs and whether usage equals 5 x (readings - runs) (DuckDB).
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
SELECT appliance_name, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE NOT COALESCE(is_continuous, false)) AS runs,
       CAST(COALESCE(SUM(CASE WHEN is_continuous THEN 5 END), 0) AS BIGINT) AS usage_minutes,
       COALESCE(SUM(CASE WHEN is_continuous THEN 5 END), 0)
           = 5 * (COUNT(*) - COUNT(*) FILTER (WHERE NOT COALESCE(is_continuous, false))) AS consistent
FROM c GROUP BY 1
