-- Household usage shares (DuckDB).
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
), j AS (
    SELECT a.household_id, u.year_month, u.appliance_name, CAST(COALESCE(u.continuous_usage, 0) AS BIGINT) AS usage_minutes
    FROM u JOIN (SELECT appliance_name, household_id FROM appliances WHERE household_id IS NOT NULL) AS a USING (appliance_name)
), t AS (
    SELECT *, CAST(SUM(usage_minutes) OVER (PARTITION BY household_id, year_month) AS BIGINT) AS household_minutes FROM j
)
SELECT household_id, year_month, appliance_name, usage_minutes, household_minutes,
       CASE WHEN household_minutes <> 0 THEN usage_minutes / household_minutes END AS share,
       CAST(ROW_NUMBER() OVER (PARTITION BY household_id, year_month ORDER BY usage_minutes DESC, appliance_name) AS INTEGER) AS rank
FROM t
