-- Ten appliances with the most minutes per month (DuckDB).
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
), r AS (
    SELECT year_month,
           CAST(ROW_NUMBER() OVER (PARTITION BY year_month
                ORDER BY continuous_usage DESC, appliance_name) AS INTEGER) AS rank,
           appliance_name, continuous_usage
    FROM u WHERE continuous_usage IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
