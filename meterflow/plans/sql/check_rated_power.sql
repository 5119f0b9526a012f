-- Each reading with its rating and whether watts lie in the rounded 5% band (DuckDB).
SELECT x.id, x.appliance_name, x.power_consumption_val, x.recorded_at_timestamp, r.rated_watts,
       CASE WHEN r.rated_watts IS NOT NULL THEN x.power_consumption_val
            BETWEEN round_even(r.rated_watts * 0.95, 0) AND round_even(r.rated_watts * 1.05, 0) END AS within_rating
FROM readings AS x LEFT JOIN ratings AS r USING (appliance_name)
