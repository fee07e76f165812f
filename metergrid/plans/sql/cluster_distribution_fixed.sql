-- Points and whole-number share per given centre.
WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM profile_lines WHERE NOT starts_with(line, 'Sensor')),
p AS (SELECT file_name, line_no, f[1] AS sensor, TRY_CAST(f[2] AS DATE) AS day, len(f) AS n_fields,
             list_transform(f[3:], lambda x: TRY_CAST(x AS DOUBLE)) AS values FROM f),
pts AS (SELECT sensor, day, arg_max(values, (file_name, line_no)) AS values FROM p
        WHERE n_fields = 146 AND day IS NOT NULL AND len(list_filter(values, lambda x: x IS NULL)) = 0
        GROUP BY sensor, day),
dist AS (SELECT sensor, day, list_transform([5.0, 15.0, 30.0, 60.0, 100.0],
              lambda c: list_reduce(list_transform(values, lambda x: (x - c) * (x - c)), lambda a, b: a + b)) AS d2 FROM pts),
a AS (SELECT sensor, day, CAST(list_position(d2, list_min(d2)) - 1 AS INTEGER) AS cluster, list_min(d2) AS best FROM dist)
SELECT cluster, count(*) AS n, CAST(floor((200 * count(*) + sum(count(*)) OVER ()) / (2 * sum(count(*)) OVER ())) AS INTEGER) AS pct
FROM a GROUP BY cluster
