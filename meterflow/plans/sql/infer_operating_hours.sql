-- Tightest daily hour window covering all of an appliance's readings (DuckDB).
WITH h AS (SELECT DISTINCT appliance_name, hour(recorded_at_timestamp) AS hr FROM readings),
g AS (
    SELECT appliance_name, hr AS end_hour,
           COALESCE(LEAD(hr) OVER (PARTITION BY appliance_name ORDER BY hr),
                    FIRST_VALUE(hr) OVER (PARTITION BY appliance_name ORDER BY hr) + 24) - hr AS gap,
           COALESCE(LEAD(hr) OVER (PARTITION BY appliance_name ORDER BY hr),
                    FIRST_VALUE(hr) OVER (PARTITION BY appliance_name ORDER BY hr)) AS start_hour
    FROM h
)
SELECT appliance_name, start_hour, end_hour, CAST(25 - gap AS INTEGER) AS hours_covered FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY appliance_name ORDER BY gap DESC, start_hour) AS rn FROM g
) WHERE rn = 1
