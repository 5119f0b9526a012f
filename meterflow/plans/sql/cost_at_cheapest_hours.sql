WITH lagged AS (
  SELECT *, lag(recorded_at_timestamp) OVER (PARTITION BY appliance_name ORDER BY recorded_at_timestamp, id) AS prev
  FROM readings
), credited AS (
  SELECT appliance_name, strftime(recorded_at_timestamp, '%Y-%m') AS year_month, recorded_at_timestamp::DATE AS day,
         hour(recorded_at_timestamp) AS h, sum(power_consumption_val::BIGINT) * 5 / 60.0 AS wh
  FROM lagged WHERE recorded_at_timestamp - prev <= INTERVAL 6 MINUTE GROUP BY ALL
), prices AS (
  SELECT month, h, min(price_per_kwh) AS price FROM tariffs, range(24) r(h)
  WHERE CASE WHEN start_hour <= end_hour THEN h BETWEEN start_hour AND end_hour ELSE h >= start_hour OR h <= end_hour END
  GROUP BY ALL
), windows AS (
  SELECT c.*, p.price,
         CASE WHEN d.appliance_name IS NOT NULL THEN d.start_hour ELSE s.start_hour END AS s_hour,
         CASE WHEN d.appliance_name IS NOT NULL THEN d.end_hour ELSE s.end_hour END AS e_hour
  FROM credited c JOIN prices p ON p.month = c.year_month AND p.h = c.h
  LEFT JOIN (SELECT DISTINCT * FROM schedules) d ON d.appliance_name = c.appliance_name AND d.schedule_date = c.day
  LEFT JOIN (SELECT DISTINCT * FROM schedules WHERE schedule_date IS NULL) s ON s.appliance_name = c.appliance_name
)
SELECT appliance_name, year_month, sum(wh / 1000 * price) AS actual_cost,
       sum(wh / 1000 * coalesce((
         SELECT min(q.price) FROM prices q WHERE q.month = year_month AND CASE
           WHEN s_hour IS NULL THEN true WHEN s_hour <= e_hour THEN q.h BETWEEN s_hour AND e_hour
           ELSE q.h >= s_hour OR q.h <= e_hour END), price)) AS lowest_cost
FROM windows GROUP BY ALL
