-- Share of allowed running time used per scheduled appliance-day (DuckDB).
WITH f AS (
    SELECT *,
           LAG(recorded_at_timestamp) OVER (
               PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS previous_timestamp,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
               || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
), c AS (
    SELECT *, recorded_at_timestamp - previous_timestamp <= INTERVAL 6 MINUTE AS is_continuous FROM f
), x AS (SELECT * FROM c), s AS (SELECT DISTINCT appliance_name, schedule_date, start_hour, end_hour FROM schedules),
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
SELECT appliance_name, CAST(recorded_at_timestamp AS DATE) AS reading_date,
       MAX(start_hour) AS start_hour, MAX(end_hour) AS end_hour,
       CAST(60 * CASE WHEN MAX(start_hour) <= MAX(end_hour) THEN MAX(end_hour) - MAX(start_hour) + 1
                      ELSE 24 - MAX(start_hour) + MAX(end_hour) + 1 END AS BIGINT) AS allowed_minutes,
       CAST(5 * COUNT(*) FILTER (WHERE is_continuous AND within_hours) AS BIGINT) AS within_minutes,
       5 * COUNT(*) FILTER (WHERE is_continuous AND within_hours)
         / (60.0 * CASE WHEN MAX(start_hour) <= MAX(end_hour) THEN MAX(end_hour) - MAX(start_hour) + 1
                        ELSE 24 - MAX(start_hour) + MAX(end_hour) + 1 END) AS utilisation
FROM h WHERE start_hour IS NOT NULL GROUP BY 1, 2
