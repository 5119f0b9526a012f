-- Runs of back-to-back readings (DuckDB).
WITH f AS (
    SELECT *,
           LAG(recorded_at_timestamp) OVER (
               PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS previous_timestamp,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
               || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
), c AS (
    SELECT *, recorded_at_timestamp - previous_timestamp <= INTERVAL 6 MINUTE AS is_continuous FROM f
), s AS (
    SELECT *, SUM(CASE WHEN COALESCE(is_continuous, false) THEN 0 ELSE 1 END) OVER (
        PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
    FROM c
)
SELECT appliance_name, MIN(recorded_at_timestamp) AS run_start, MAX(recorded_at_timestamp) AS run_end,
       COUNT(*) AS readings, CAST(5 * (COUNT(*) - 1) AS BIGINT) AS credited_minutes
FROM s GROUP BY appliance_name, run_no
