-- Readings per appliance and month by gap class (DuckDB).
WITH f AS (
    SELECT *,
           LAG(recorded_at_timestamp) OVER (
               PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS previous_timestamp,
           CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
               || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month
    FROM readings
), c AS (
    SELECT *, recorded_at_timestamp - previous_timestamp <= INTERVAL 6 MINUTE AS is_continuous FROM f
), g AS (SELECT *, recorded_at_timestamp - previous_timestamp AS gap FROM c)
SELECT appliance_name, year_month, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE previous_timestamp IS NULL) AS no_predecessor,
       COUNT(*) FILTER (WHERE gap <= INTERVAL 6 MINUTE) AS continuous,
       COUNT(*) FILTER (WHERE gap > INTERVAL 6 MINUTE AND gap <= INTERVAL 15 MINUTE) AS missed_round,
       COUNT(*) FILTER (WHERE gap > INTERVAL 15 MINUTE AND gap <= INTERVAL 60 MINUTE) AS short_break,
       COUNT(*) FILTER (WHERE gap > INTERVAL 60 MINUTE) AS switched_off
FROM g GROUP BY 1, 2
