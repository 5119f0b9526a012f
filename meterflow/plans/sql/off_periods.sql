-- Gaps of over an hour between consecutive reading times (DuckDB).
WITH t AS (SELECT DISTINCT appliance_name, recorded_at_timestamp FROM readings),
p AS (
    SELECT appliance_name, recorded_at_timestamp AS gap_end,
           LAG(recorded_at_timestamp) OVER (PARTITION BY appliance_name ORDER BY recorded_at_timestamp) AS gap_start
    FROM t
)
SELECT appliance_name, gap_start, gap_end,
       CAST(floor(epoch_us(gap_end - gap_start) / 60000000) AS BIGINT) AS gap_minutes
FROM p WHERE gap_end - gap_start > INTERVAL 60 MINUTE
