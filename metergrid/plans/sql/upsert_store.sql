-- By row key, the stored days merged with the feed's latest value per slot, replicas 1 and 2.
WITH cells AS (
  SELECT sensor AS s, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, arg_max(value, reading_id) AS value
  FROM readings WHERE value IS NOT NULL GROUP BY ALL),
m AS (SELECT s, day, map_from_entries(list({'k': lpad(CAST(slot // 6 AS VARCHAR), 2, '0') || ':' || CAST((slot % 6) * 10 AS VARCHAR) || CASE WHEN slot % 6 = 0 THEN '0' ELSE '' END, 'v': value} ORDER BY slot)) AS slots FROM cells GROUP BY s, day),
n AS (SELECT CAST(r AS INTEGER) AS replica, CAST(r AS VARCHAR) || s AS sensor, day, slots FROM m, range(1, 3) t(r)),
k AS (SELECT *, CAST(list_reduce(list_prepend(0::BIGINT, list_transform(string_split(sensor || strftime(day, '%Y-%m-%d'), ''), lambda c: unicode(c)::BIGINT)), lambda h, c: (h * 31 + c) % 2147483648) % 3 AS INTEGER) AS bucket FROM n),
b AS (SELECT *, CAST(bucket AS VARCHAR) || '#' || sensor || '#' || strftime(day, '%Y-%m-%d') AS row_key FROM k)
SELECT row_key, coalesce(o.replica, b.replica) AS replica, coalesce(o.bucket, b.bucket) AS bucket, coalesce(o.sensor, b.sensor) AS sensor, coalesce(o.day, b.day) AS day,
       CASE WHEN slots IS NULL THEN measure1 ELSE map_concat(coalesce(measure1, MAP {}), slots) END AS measure1,
       CASE WHEN slots IS NULL THEN measure2 ELSE map_concat(coalesce(measure2, MAP {}), slots) END AS measure2
FROM stored_days o FULL OUTER JOIN b USING (row_key)
