-- Standby, faulty, in-band and out-of-band readings per appliance and month (DuckDB).
WITH b AS (
    SELECT x.appliance_name, CAST(year(recorded_at_timestamp) AS VARCHAR) || '-' || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month, x.power_consumption_val AS v, r.rated_watts,
           CASE WHEN r.rated_watts IS NOT NULL THEN x.power_consumption_val
                BETWEEN round_even(r.rated_watts * 0.95, 0) AND round_even(r.rated_watts * 1.05, 0) END AS w
    FROM readings AS x LEFT JOIN ratings AS r USING (appliance_name)
)
SELECT appliance_name, year_month, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE v = 0) AS zero_watts, COUNT(*) FILTER (WHERE v < 0) AS negative_watts,
       MAX(rated_watts) AS rated_watts,
       CASE WHEN MAX(rated_watts) IS NOT NULL THEN COUNT(*) FILTER (WHERE v > 0 AND w) END AS within_rating,
       CASE WHEN MAX(rated_watts) IS NOT NULL THEN COUNT(*) FILTER (WHERE v > 0 AND NOT w) END AS outside_rating,
       MIN(v) AS min_watts, MAX(v) AS max_watts
FROM b GROUP BY 1, 2
