-- Raw names that fold to one form (DuckDB).
SELECT regexp_replace(trim(lower(appliance_name), ' '), ' +', ' ', 'g') AS folded_name, list_sort(list(DISTINCT appliance_name)) AS variants,
       COUNT(*) AS readings, MIN(recorded_at_timestamp) AS first_seen, MAX(recorded_at_timestamp) AS last_seen
FROM readings GROUP BY 1 HAVING COUNT(DISTINCT appliance_name) >= 2
