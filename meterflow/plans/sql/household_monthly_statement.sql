WITH lagged AS (
  SELECT *, recorded_at_timestamp - lag(recorded_at_timestamp) OVER (
    PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) <= INTERVAL 6 MINUTE AS continuous
  FROM readings
), prices AS (
  SELECT month, h, min(price_per_kwh) AS price FROM tariffs, range(24) r(h)
  WHERE CASE WHEN start_hour <= end_hour THEN h BETWEEN start_hour AND end_hour ELSE h >= start_hour OR h <= end_hour END
  GROUP BY ALL
), own AS (
  SELECT household_id, appliance_name, strftime(recorded_at_timestamp, '%Y-%m') AS year_month,
         coalesce(continuous, false) AS continuous, power_consumption_val::BIGINT AS watts, price
  FROM lagged JOIN appliances USING (appliance_name)
  LEFT JOIN prices ON month = strftime(recorded_at_timestamp, '%Y-%m') AND h = hour(recorded_at_timestamp)
  WHERE household_id IS NOT NULL
), ranked AS (
  SELECT household_id, year_month, first(appliance_name ORDER BY w DESC, encode(appliance_name)) AS top_appliance
  FROM (SELECT household_id, year_month, appliance_name, sum(watts) AS w FROM own WHERE continuous GROUP BY ALL) GROUP BY ALL
)
SELECT household_id, year_month, 5 * count(*) FILTER (continuous) AS usage_minutes,
       coalesce(sum(watts) FILTER (continuous), 0) * 5 / 60.0 AS energy_wh,
       sum(watts * 5 / 60.0 / 1000 * price) FILTER (continuous) AS cost, any_value(top_appliance) AS top_appliance
FROM own LEFT JOIN ranked USING (household_id, year_month) GROUP BY household_id, year_month
