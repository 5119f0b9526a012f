-- Greatest month label with a reading (DuckDB).
SELECT MAX(CAST(year(recorded_at_timestamp) AS VARCHAR) || '-'
           || lpad(CAST(month(recorded_at_timestamp) AS VARCHAR), 2, '0')) AS latest_month
FROM readings
