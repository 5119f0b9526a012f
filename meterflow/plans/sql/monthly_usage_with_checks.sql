-- Monthly usage with readings outside rating and outside hours (DuckDB).
WITH f AS (
    SELECT *,
           LAG(recorded_at_timestamp) OVER (
               PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS previous_timestamp,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
               || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
), c AS (
    SELECT *, recorded_at_timestamp - previous_timestamp <= INTERVAL 6 MINUTE AS is_continuous FROM f
), x AS (
    SELECT c.*, CASE WHEN r.rated_watts IS NOT NULL THEN c.power_consumption_val
                BETWEEN round_even(r.rated_watts * 0.95, 0) AND round_even(r.rated_watts * 1.05, 0) END AS wr
    FROM c LEFT JOIN ratings AS r USING (appliance_name)
), s AS (SELECT DISTINCT appliance_name, schedule_date, start_hour, end_hour FROM schedules),
j AS (
    SELECT x.*,
           CASE WHEN d.appliance_name IS NOT NULL THEN d.start_hour ELSE st.start_hour END AS start_hour,
           CASE WHEN d.appliance_name IS NOT NULL THEN d.end_hour ELSE st.end_hour END AS end_hour
    FROM x
    LEFT JOIN s AS d ON d.appliance_name = x.appliance_name
                    AND d.schedule_date = CAST(x.recorded_at_timestamp AS DATE)
    LEFT JOIN s AS st ON st.appliance_name = x.appliance_name AND st.schedule_date IS NULL
), h AS (
    SELECT *, CASE WHEN start_hour <= end_hour THEN hour(recorded_at_timestamp) BETWEEN start_hour AND end_hour
                   WHEN start_hour > end_hour THEN hour(recorded_at_timestamp) >= start_hour
                                                OR hour(recorded_at_timestamp) <= end_hour END AS within_hours
    FROM j
)
SELECT appliance_name, year_month,
       CAST(SUM(CASE WHEN is_continuous THEN 5 END) AS BIGINT) AS continuous_usage,
       COUNT(*) FILTER (WHERE NOT wr) AS out_of_rating,
       COUNT(*) FILTER (WHERE NOT within_hours) AS off_hours
FROM h GROUP BY 1, 2
