-- Usage by kind month (DuckDB).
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
SELECT a.kind, c.year_month, COUNT(DISTINCT c.appliance_name) AS appliances, COUNT(*) AS readings,
       CAST(COALESCE(SUM(CASE WHEN c.is_continuous THEN 5 END), 0) AS BIGINT) AS usage_minutes
FROM c LEFT JOIN appliances AS a USING (appliance_name) GROUP BY 1, 2
