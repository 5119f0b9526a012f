-- Change in minutes from the calendar month before (DuckDB).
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
), m AS (
    SELECT appliance_name, year_month, CAST(COALESCE(continuous_usage, 0) AS BIGINT) AS usage_minutes,
           strftime(CAST(year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_ym
    FROM u
)
SELECT m.appliance_name, m.year_month, m.usage_minutes,
       CAST(COALESCE(p.usage_minutes, 0) AS BIGINT) AS previous_minutes,
       CAST(m.usage_minutes - COALESCE(p.usage_minutes, 0) AS BIGINT) AS change_minutes,
       CASE WHEN COALESCE(p.usage_minutes, 0) <> 0
            THEN (m.usage_minutes - p.usage_minutes) / p.usage_minutes END AS change_ratio
FROM m LEFT JOIN m AS p ON p.appliance_name = m.appliance_name AND p.year_month = m.prev_ym
