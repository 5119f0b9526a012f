-- Impossible values and repeated keys in ratings and schedules (DuckDB).
SELECT DISTINCT * FROM (
    SELECT 'ratings' AS source, appliance_name, CAST(NULL AS DATE) AS schedule_date,
           CASE WHEN rated_watts IS NULL OR rated_watts <= 0 THEN 'rating_not_positive'
                WHEN round_even(rated_watts * 1.05, 0) > 32767 THEN 'rating_too_high' END AS problem
    FROM ratings
    UNION ALL
    SELECT 'schedules', appliance_name, schedule_date,
           CASE WHEN start_hour IS NULL OR end_hour IS NULL OR start_hour NOT BETWEEN 0 AND 23
                     OR end_hour NOT BETWEEN 0 AND 23 THEN 'hour_out_of_range' END
    FROM schedules
    UNION ALL
    SELECT 'ratings', appliance_name, CAST(NULL AS DATE), 'repeated_key' FROM ratings GROUP BY 2 HAVING COUNT(*) > 1
    UNION ALL
    SELECT 'schedules', appliance_name, schedule_date, 'repeated_key' FROM schedules GROUP BY 2, 3 HAVING COUNT(*) > 1
) WHERE problem IS NOT NULL
