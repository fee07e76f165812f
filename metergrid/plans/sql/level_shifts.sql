-- The split of each sensor's days into two levels with the least squared error.
WITH cells AS (
  SELECT sensor, ts::DATE AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, max_by(value, reading_id) AS value
  FROM readings WHERE value IS NOT NULL GROUP BY ALL
), levels AS (
  SELECT sensor, day, median(value) AS level FROM cells GROUP BY ALL
), splits AS (
  SELECT a.sensor, a.day AS shift_day,
    avg(b.level) FILTER (b.day < a.day) AS before, avg(b.level) FILTER (b.day >= a.day) AS after,
    coalesce(var_pop(b.level) FILTER (b.day < a.day) * count(*) FILTER (b.day < a.day), 0) + var_pop(b.level) FILTER (b.day >= a.day) * count(*) FILTER (b.day >= a.day) AS error,
    var_pop(b.level) * count(*) AS squares
  FROM levels a JOIN levels b USING (sensor) GROUP BY ALL
  HAVING count(*) FILTER (b.day < a.day) >= 7 AND count(*) FILTER (b.day >= a.day) >= 7
)
SELECT sensor, shift_day, before, after, CASE WHEN squares = 0 THEN 0 ELSE 1 - error / squares END AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY round(error, 9), shift_day) = 1
