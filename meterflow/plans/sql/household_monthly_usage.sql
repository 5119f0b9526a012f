-- Household monthly usage (DuckDB).
WITH f AS (
    SELECT *,
           LAG(recorded_at_timestamp) OVER (
               PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS previous_timestamp,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
               || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
), c AS (
    SELECT *, recorded_at_timestamp - previous_timestamp <= INTERVAL 6 MINUTE AS is_continuous FROM f
), u AS (
    SELECT appliance_name, year_month,
           CAST(SUM(CASE WHEN is_continuous THEN 5 END) AS BIGINT) AS continuous_usage
    FROM c GROUP BY appliance_name, year_month
)
SELECT a.household_id, u.year_month, COUNT(DISTINCT u.appliance_name) AS appliances,
       CAST(SUM(COALESCE(u.continuous_usage, 0)) AS BIGINT) AS usage_minutes
FROM u JOIN (SELECT appliance_name, household_id FROM appliances WHERE household_id IS NOT NULL) AS a USING (appliance_name) GROUP BY 1, 2
