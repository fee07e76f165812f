-- Slots present, their slot-ordered sum and mean per sensor-day.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot,
         arg_max(value, reading_id) AS value, max(reading_id) AS reading_id
  FROM readings WHERE value IS NOT NULL
  GROUP BY sensor, CAST(ts AS DATE), (hour(ts) * 60 + minute(ts)) // 10
)
SELECT sensor, day, CAST(count(*) AS INTEGER) AS n,
       list_reduce(list(value ORDER BY slot), lambda a, b: a + b) AS total,
       list_reduce(list(value ORDER BY slot), lambda a, b: a + b) / count(*) AS day_mean
FROM cells GROUP BY sensor, day
