-- The store loaded from raw lines: trimmed and validated, latest (file_name, line_no) per slot, 5 replicas x 5 channels.
WITH f AS (
  SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f FROM reading_lines),
v AS (
  SELECT file_name, line_no, f[1] AS s, CAST(f[2] AS TIMESTAMP) AS ts, CAST(f[3] AS DOUBLE) AS value FROM f
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
    AND TRY_CAST(f[2] AS TIMESTAMP) IS NOT NULL AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
cells AS (
  SELECT s, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, arg_max(value, (file_name, line_no)) AS value
  FROM v GROUP BY ALL),
m AS (SELECT s, day, map_from_entries(list({'k': lpad(CAST(slot // 6 AS VARCHAR), 2, '0') || ':' || CAST((slot % 6) * 10 AS VARCHAR) || CASE WHEN slot % 6 = 0 THEN '0' ELSE '' END, 'v': value} ORDER BY slot)) AS slots FROM cells GROUP BY s, day),
r AS (SELECT CAST(r AS INTEGER) AS replica, CAST(r AS VARCHAR) || s AS sensor, day, slots FROM m, range(1, 6) t(r)),
b AS (SELECT *, CAST(list_reduce(list_prepend(0::BIGINT, list_transform(string_split(sensor || strftime(day, '%Y-%m-%d'), ''), lambda c: unicode(c)::BIGINT)), lambda h, c: (h * 31 + c) % 2147483648) % 3 AS INTEGER) AS bucket FROM r)
SELECT replica, bucket, CAST(bucket AS VARCHAR) || '#' || sensor || '#' || strftime(day, '%Y-%m-%d') AS row_key, sensor, day,
       slots AS measure1, slots AS measure2, slots AS measure3, slots AS measure4, slots AS measure5
FROM b
