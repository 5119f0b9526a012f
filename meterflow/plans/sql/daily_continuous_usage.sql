-- Minutes of continuous use per appliance and day (DuckDB).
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
SELECT appliance_name, CAST(recorded_at_timestamp AS DATE) AS reading_date,
       CAST(SUM(CASE WHEN is_continuous THEN 5 END) AS BIGINT) AS usage_minutes
FROM c GROUP BY 1, 2
