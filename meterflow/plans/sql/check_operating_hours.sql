-- Each reading with its day's operating hours (DuckDB).
WITH x AS (SELECT * FROM readings), s AS (SELECT DISTINCT appliance_name, schedule_date, start_hour, end_hour FROM schedules),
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
SELECT id, appliance_name, recorded_at_timestamp, start_hour, end_hour, within_hours FROM h
