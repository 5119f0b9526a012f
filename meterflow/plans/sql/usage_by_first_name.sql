WITH RECURSIVE traced AS (
  SELECT DISTINCT appliance_name, recorded_at_timestamp::DATE AS day, appliance_name AS name,
         recorded_at_timestamp::DATE + 1 AS before, 0 AS steps
  FROM readings
  UNION ALL
  SELECT t.appliance_name, t.day, r.old_name, r.from_date, t.steps + 1
  FROM traced t JOIN renames r ON r.new_name = t.name AND r.from_date < t.before
  WHERE NOT EXISTS (SELECT 1 FROM renames x WHERE x.new_name = t.name AND x.from_date < t.before AND x.from_date > r.from_date)
), roots AS (
  SELECT appliance_name, day, arg_max(name, steps) AS name FROM traced GROUP BY ALL
), lagged AS (
  SELECT n.name, r.appliance_name, recorded_at_timestamp AS ts,
         lag(recorded_at_timestamp) OVER (PARTITION BY n.name ORDER BY recorded_at_timestamp) AS prev
  FROM readings r JOIN roots n ON n.appliance_name = r.appliance_name AND n.day = r.recorded_at_timestamp::DATE
)
SELECT name AS appliance_name, strftime(ts, '%Y-%m') AS year_month, count(*) FILTER (name <> appliance_name) AS renamed_readings,
       5 * nullif(count(*) FILTER (ts - prev <= INTERVAL 6 MINUTE), 0) AS continuous_usage
FROM lagged GROUP BY 1, 2
