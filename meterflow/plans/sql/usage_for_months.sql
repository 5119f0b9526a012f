-- Monthly usage for 2024-01 to 2024-02, gaps measured over all history (DuckDB).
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
SELECT * FROM u WHERE year_month BETWEEN '2024-01' AND '2024-02'
