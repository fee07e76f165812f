-- Each sensor's last observed day with its profile and mean.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot,
         arg_max(value, reading_id) AS value, max(reading_id) AS reading_id
  FROM readings WHERE value IS NOT NULL
  GROUP BY sensor, CAST(ts AS DATE), (hour(ts) * 60 + minute(ts)) // 10
), p AS (
  SELECT sensor, day, list_transform(range(144), lambda i: map_from_entries(list({'k': slot, 'v': value}))[i]) AS values,
         list_reduce(list(value ORDER BY slot), lambda a, b: a + b) / count(*) AS day_mean
  FROM cells GROUP BY sensor, day)
SELECT sensor, day, values, day_mean FROM p QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY day DESC) = 1
