-- Monthly usage after copies of a reading are removed (DuckDB).
WITH d AS (
    SELECT MIN(id) AS id, appliance_name, power_consumption_val, recorded_at_timestamp
    FROM readings GROUP BY appliance_name, power_consumption_val, recorded_at_timestamp
), f AS (
    SELECT *, LAG(recorded_at_timestamp) OVER (PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS prev,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-' || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM d
)
SELECT appliance_name, year_month,
       CAST(SUM(CASE WHEN recorded_at_timestamp - prev <= INTERVAL 6 MINUTE THEN 5 END) AS BIGINT) AS continuous_usage
FROM f GROUP BY 1, 2
