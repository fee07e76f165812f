-- Sensor-days with all 144 slots filled.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot,
         arg_max(value, reading_id) AS value, max(reading_id) AS reading_id
  FROM readings WHERE value IS NOT NULL
  GROUP BY sensor, CAST(ts AS DATE), (hour(ts) * 60 + minute(ts)) // 10
)
SELECT sensor, day, list_reduce(list(value ORDER BY slot), lambda a, b: a + b) / 144 AS day_mean,
       min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY sensor, day HAVING count(*) = 144
