-- 24-slot day profiles from the latest reading per hour.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, hour(ts) AS slot, arg_max(value, reading_id) AS value
  FROM readings WHERE value IS NOT NULL GROUP BY sensor, CAST(ts AS DATE), hour(ts))
SELECT sensor, day, list_transform(range(24), lambda i: map_from_entries(list({'k': slot, 'v': value}))[i]) AS values,
       CAST(count(*) AS INTEGER) AS n
FROM cells GROUP BY sensor, day
