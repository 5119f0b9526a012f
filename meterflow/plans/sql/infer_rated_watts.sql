-- Lower median of each appliance's watts (DuckDB).
WITH r AS (
    SELECT appliance_name, power_consumption_val AS v,
           ROW_NUMBER() OVER (PARTITION BY appliance_name ORDER BY power_consumption_val) AS pos,
           COUNT(*) OVER (PARTITION BY appliance_name) AS n
    FROM readings
)
SELECT appliance_name, MAX(n) AS readings, MAX(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN v END) AS median_watts
FROM r GROUP BY 1
