-- Newest reading of each appliance, greatest id at one instant (DuckDB).
SELECT appliance_name, id, recorded_at_timestamp, power_consumption_val FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY appliance_name ORDER BY recorded_at_timestamp DESC, id DESC) AS rn
    FROM readings
) WHERE rn = 1
