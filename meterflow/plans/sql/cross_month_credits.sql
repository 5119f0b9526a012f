-- Continuous readings whose predecessor lies in an earlier month (DuckDB).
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
SELECT appliance_name, year_month, COUNT(*) AS credits
FROM c
WHERE is_continuous
  AND strftime(previous_timestamp, '%Y-%m') <> year_month
GROUP BY 1, 2
