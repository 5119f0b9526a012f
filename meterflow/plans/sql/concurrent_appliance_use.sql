-- Minutes that two appliances of a household ran at the same time (DuckDB).
WITH f AS (
    SELECT appliance_name, recorded_at_timestamp AS ts,
           LAG(recorded_at_timestamp) OVER (PARTITION BY appliance_name ORDER BY recorded_at_timestamp) AS prev
    FROM readings
), steps AS (
    -- Between two readings of a run the appliance was on; months are split at midnight.
    SELECT f.appliance_name, a.household_id, m.month, greatest(prev, m.month) AS begins, least(ts, m.month + INTERVAL 1 MONTH) AS ends
    FROM f JOIN appliances a USING (appliance_name),
         LATERAL (SELECT DISTINCT date_trunc('month', t)::TIMESTAMP AS month FROM (VALUES (prev), (ts)) x(t)) m
    WHERE ts - prev <= INTERVAL 6 MINUTE AND ts > prev AND a.household_id IS NOT NULL
)
SELECT a.household_id, strftime(a.month, '%Y-%m') AS year_month, a.appliance_name AS appliance_a, b.appliance_name AS appliance_b,
       SUM(date_diff('microsecond', greatest(a.begins, b.begins), least(a.ends, b.ends))) / 60000000 AS overlap_minutes
FROM steps a JOIN steps b ON a.household_id = b.household_id AND a.month = b.month
     AND a.appliance_name < b.appliance_name AND a.begins < b.ends AND b.begins < a.ends
GROUP BY ALL
