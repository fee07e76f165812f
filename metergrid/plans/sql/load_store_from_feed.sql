-- The store built from the reading feed with two replicas and two channels.
WITH cells AS (
  SELECT sensor AS s, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, arg_max(value, reading_id) AS value
  FROM readings WHERE value IS NOT NULL GROUP BY ALL),
m AS (SELECT s, day, map_from_entries(list({'k': lpad(CAST(slot // 6 AS VARCHAR), 2, '0') || ':' || CAST((slot % 6) * 10 AS VARCHAR) || CASE WHEN slot % 6 = 0 THEN '0' ELSE '' END, 'v': value} ORDER BY slot)) AS slots
      FROM cells GROUP BY s, day),
r AS (SELECT CAST(r AS INTEGER) AS replica, CAST(r AS VARCHAR) || s AS sensor, day, slots FROM m, range(1, 3) t(r)),
b AS (SELECT *, CAST(list_reduce(list_prepend(0::BIGINT, list_transform(string_split(sensor || strftime(day, '%Y-%m-%d'), ''), lambda c: unicode(c)::BIGINT)), lambda h, c: (h * 31 + c) % 2147483648) % 3 AS INTEGER) AS bucket FROM r)
SELECT CAST(bucket AS VARCHAR) || '#' || sensor || '#' || strftime(day, '%Y-%m-%d') AS row_key, replica, bucket, sensor, day,
       slots AS measure1, slots AS measure2
FROM b
