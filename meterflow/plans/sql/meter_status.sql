-- Whether each meter reports, is silent, never reported or is retired (DuckDB).
WITH RECURSIVE days AS (
  SELECT appliance_name, recorded_at_timestamp::DATE AS day, MAX(recorded_at_timestamp) AS last FROM readings GROUP BY ALL
), traced AS (
  SELECT appliance_name, day, last, appliance_name AS name, day + 1 AS before, 0 AS steps FROM days
  UNION ALL
  SELECT t.appliance_name, t.day, t.last, r.old_name, r.from_date, t.steps + 1
  FROM traced t JOIN renames r ON r.new_name = t.name AND r.from_date < t.before
  WHERE NOT EXISTS (SELECT 1 FROM renames x WHERE x.new_name = t.name AND x.from_date < t.before AND x.from_date > r.from_date)
), roots AS (
  SELECT last, arg_max(name, steps) AS name FROM traced GROUP BY appliance_name, day, last
), seen AS (
  SELECT name, MAX(last) AS last_reading FROM roots GROUP BY name
), names AS (
  SELECT appliance_name FROM ratings UNION SELECT appliance_name FROM appliances UNION SELECT appliance_name FROM retirements
), now AS (
  SELECT MAX(recorded_at_timestamp) AS as_of FROM readings
)
SELECT n.appliance_name, t.retired_on, s.last_reading,
       CASE WHEN s.last_reading::DATE > t.retired_on THEN 'reporting_after_retirement'
            WHEN t.retired_on <= as_of::DATE THEN 'retired'
            WHEN s.last_reading IS NULL THEN 'never_reported'
            WHEN as_of - s.last_reading > INTERVAL 24 HOUR THEN 'silent' ELSE 'reporting' END AS status
FROM names n LEFT JOIN retirements t USING (appliance_name) LEFT JOIN seen s ON s.name = n.appliance_name, now
