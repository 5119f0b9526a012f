-- Each household's greatest combined five-minute draw per day (DuckDB).
WITH r AS (
    SELECT a.household_id, x.appliance_name, CAST(x.recorded_at_timestamp AS DATE) AS reading_date,
           time_bucket(INTERVAL 5 MINUTE, x.recorded_at_timestamp) AS slot, MAX(x.power_consumption_val) AS draw
    FROM readings AS x JOIN (SELECT appliance_name, household_id FROM appliances WHERE household_id IS NOT NULL) AS a USING (appliance_name) GROUP BY 1, 2, 3, 4
), l AS (SELECT household_id, reading_date, slot, SUM(draw) AS load FROM r GROUP BY 1, 2, 3),
p AS (
    SELECT household_id, reading_date, CAST(load AS BIGINT) AS peak_watts, slot AS peak_slot,
           ROW_NUMBER() OVER (PARTITION BY household_id, reading_date ORDER BY load DESC, slot) AS rn
    FROM l
), n AS (SELECT household_id, reading_date, COUNT(DISTINCT appliance_name) AS appliances FROM r GROUP BY 1, 2)
SELECT p.household_id, p.reading_date, p.peak_watts, p.peak_slot, n.appliances
FROM p JOIN n USING (household_id, reading_date) WHERE rn = 1
