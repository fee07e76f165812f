-- 144-slot day profiles, NULL where a slot has no value.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot,
         arg_max(value, reading_id) AS value, max(reading_id) AS reading_id
  FROM readings WHERE value IS NOT NULL
  GROUP BY sensor, CAST(ts AS DATE), (hour(ts) * 60 + minute(ts)) // 10
)
SELECT sensor, day, list_transform(range(144), lambda i: map_from_entries(list({'k': slot, 'v': value}))[i]) AS values
FROM cells GROUP BY sensor, day
