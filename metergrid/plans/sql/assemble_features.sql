-- Fixed-width features; missing values replaced by the line's mean.
WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM profile_lines WHERE NOT starts_with(line, 'Sensor')),
p AS (SELECT file_name, line_no, f[1] AS sensor, TRY_CAST(f[2] AS DATE) AS day, len(f) AS n_fields,
             list_transform(f[3:], lambda x: TRY_CAST(x AS DOUBLE)) AS values FROM f),
d AS (SELECT sensor, day, arg_max(values, (file_name, line_no)) AS values FROM p
      WHERE n_fields = 146 AND day IS NOT NULL GROUP BY sensor, day),
m AS (SELECT sensor, day, values, len(list_filter(values, lambda x: x IS NOT NULL)) AS k,
             list_reduce(list_filter(values, lambda x: x IS NOT NULL), lambda a, b: a + b) AS total FROM d)
SELECT sensor, day, list_transform(values, lambda x: coalesce(x, total / k)) AS features, CAST(144 - k AS INTEGER) AS n_missing
FROM m WHERE k > 0
