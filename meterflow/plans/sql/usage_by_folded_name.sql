-- Monthly usage with spellings merged by folded name (DuckDB).
WITH f AS (
    SELECT *, regexp_replace(trim(lower(appliance_name), ' '), ' +', ' ', 'g') AS folded_name,
           LAG(recorded_at_timestamp) OVER (PARTITION BY regexp_replace(trim(lower(appliance_name), ' '), ' +', ' ', 'g') ORDER BY recorded_at_timestamp, id) AS prev,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-' || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
)
SELECT folded_name, year_month, COUNT(DISTINCT appliance_name) AS spellings,
       CAST(SUM(CASE WHEN recorded_at_timestamp - prev <= INTERVAL 6 MINUTE THEN 5 END) AS BIGINT) AS continuous_usage
FROM f GROUP BY 1, 2
