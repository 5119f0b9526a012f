-- Declared bronze constraints and the rows failing each (DuckDB).
WITH k AS (SELECT id, COUNT(*) AS n FROM readings WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
a AS (
    SELECT COUNT(*) FILTER (WHERE id IS NULL) AS id_null,
           (SELECT COALESCE(SUM(n), 0) FROM k) AS id_repeated,
           COUNT(*) FILTER (WHERE appliance_name IS NULL) AS name_null,
           COUNT(*) FILTER (WHERE length(appliance_name) > 50) AS name_too_long,
           COUNT(*) FILTER (WHERE power_consumption_val IS NULL) AS watts_null,
           COUNT(*) FILTER (WHERE recorded_at_timestamp IS NULL) AS time_null
    FROM readings
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed
FROM a UNPIVOT (failing_rows FOR check_name IN (id_null, id_repeated, name_null, name_too_long, watts_null, time_null))
