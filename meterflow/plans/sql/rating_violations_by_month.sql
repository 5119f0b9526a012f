-- Readings inside and outside the rating band per appliance and month (DuckDB).
WITH b AS (
    SELECT x.appliance_name, CAST(year(recorded_at_timestamp) AS VARCHAR) || '-' || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0') AS year_month, r.rated_watts,
           CASE WHEN r.rated_watts IS NOT NULL THEN x.power_consumption_val
                BETWEEN round_even(r.rated_watts * 0.95, 0) AND round_even(r.rated_watts * 1.05, 0) END AS w
    FROM readings AS x LEFT JOIN ratings AS r USING (appliance_name)
)
SELECT appliance_name, year_month, COUNT(*) AS readings, MAX(rated_watts) AS rated_watts,
       CASE WHEN MAX(rated_watts) IS NOT NULL THEN COUNT(*) FILTER (WHERE w) END AS within_count,
       CASE WHEN MAX(rated_watts) IS NOT NULL THEN COUNT(*) FILTER (WHERE NOT w) END AS outside_count
FROM b GROUP BY 1, 2
