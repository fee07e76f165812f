-- Extracted days labelled with the mean of the sensor's next extracted day.
WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM profile_lines WHERE NOT starts_with(line, 'Sensor')),
p AS (SELECT file_name, line_no, f[1] AS sensor, TRY_CAST(f[2] AS DATE) AS day, len(f) AS n_fields,
             list_transform(f[3:], lambda x: TRY_CAST(x AS DOUBLE)) AS values FROM f),
d AS (SELECT sensor, day, arg_max(values, (file_name, line_no)) AS values FROM p WHERE day IS NOT NULL GROUP BY sensor, day),
m AS (SELECT sensor, day, values,
             list_reduce(list_filter(values, lambda x: x IS NOT NULL), lambda a, b: a + b) / nullif(len(list_filter(values, lambda x: x IS NOT NULL)), 0) AS day_mean
      FROM d)
SELECT sensor, day, values, lead(day_mean) OVER (PARTITION BY sensor ORDER BY day) AS next_mean FROM m
