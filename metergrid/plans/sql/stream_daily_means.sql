-- Slots with a value and their mean per sensor-day, latest reading_id per slot.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, arg_max(value, reading_id) AS value
  FROM readings WHERE value IS NOT NULL GROUP BY ALL)
SELECT sensor, day, CAST(count(*) AS INTEGER) AS n,
       list_reduce(list(value ORDER BY slot), lambda a, b: a + b) / count(*) AS day_mean
FROM cells GROUP BY sensor, day
