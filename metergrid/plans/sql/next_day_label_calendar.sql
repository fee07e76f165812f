-- Day mean and the next calendar day's mean, NULL across a gap.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot,
         arg_max(value, reading_id) AS value, max(reading_id) AS reading_id
  FROM readings WHERE value IS NOT NULL
  GROUP BY sensor, CAST(ts AS DATE), (hour(ts) * 60 + minute(ts)) // 10
), means AS (
  SELECT sensor, day, list_reduce(list(value ORDER BY slot), lambda a, b: a + b) / count(*) AS day_mean
  FROM cells GROUP BY sensor, day)
SELECT a.sensor, a.day, a.day_mean, b.day_mean AS next_mean
FROM means a LEFT JOIN means b ON a.sensor = b.sensor AND b.day = a.day + INTERVAL 1 DAY
