-- Names in readings lacking a rating, schedule or register entry (DuckDB).
WITH n AS (SELECT appliance_name, COUNT(*) AS readings FROM readings GROUP BY 1),
j AS (
    SELECT n.appliance_name, n.readings,
           n.appliance_name IN (SELECT appliance_name FROM ratings) AS has_rating,
           n.appliance_name IN (SELECT appliance_name FROM schedules) AS has_schedule,
           n.appliance_name IN (SELECT appliance_name FROM appliances) AS registered
    FROM n
)
SELECT * FROM j WHERE NOT (has_rating AND has_schedule AND registered)
