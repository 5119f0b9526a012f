-- Days more than three standard deviations from the appliance's daily mean (DuckDB).
WITH f AS (
    SELECT *,
           LAG(recorded_at_timestamp) OVER (
               PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS previous_timestamp,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
               || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
), c AS (
    SELECT *, recorded_at_timestamp - previous_timestamp <= INTERVAL 6 MINUTE AS is_continuous FROM f
), d AS (
    SELECT appliance_name, CAST(recorded_at_timestamp AS DATE) AS reading_date,
           CAST(COALESCE(SUM(CASE WHEN is_continuous THEN 5 END), 0) AS BIGINT) AS usage_minutes
    FROM c GROUP BY 1, 2
), s AS (
    SELECT appliance_name, AVG(usage_minutes) AS mean_minutes, STDDEV_POP(usage_minutes) AS std_minutes
    FROM d GROUP BY 1
)
SELECT d.appliance_name, d.reading_date, d.usage_minutes, s.mean_minutes, s.std_minutes,
       (d.usage_minutes - s.mean_minutes) / s.std_minutes AS z_score
FROM d JOIN s USING (appliance_name)
WHERE s.std_minutes > 0 AND abs(d.usage_minutes - s.mean_minutes) > 3 * s.std_minutes
