-- Rated appliances' median reading against their band (DuckDB).
WITH r AS (
    SELECT appliance_name, power_consumption_val AS v,
           ROW_NUMBER() OVER (PARTITION BY appliance_name ORDER BY power_consumption_val) AS pos,
           COUNT(*) OVER (PARTITION BY appliance_name) AS n
    FROM readings
)
, m AS (SELECT appliance_name, MAX(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN v END) AS median_watts FROM r GROUP BY 1)
SELECT m.appliance_name, t.rated_watts, m.median_watts,
       m.median_watts BETWEEN round_even(t.rated_watts * 0.95, 0) AND round_even(t.rated_watts * 1.05, 0) AS within_band
FROM m JOIN ratings AS t USING (appliance_name)
