-- Extract data lines as sensor, day, values and field count.
WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM profile_lines WHERE NOT starts_with(line, 'Sensor'))
SELECT file_name, line_no, f[1] AS sensor,
       CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END AS day,
       list_transform(f[3:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(x AS DOUBLE) END) AS values,
       CAST(len(f) AS INTEGER) AS n_fields
FROM f
