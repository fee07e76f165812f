-- Minimum and maximum of each feature position and of the label.
WITH f AS (SELECT file_name, line_no, regexp_extract(file_name, '([^/]+)/[^/]*$', 1) AS sensor, string_split(line, ',') AS f FROM labelled_lines),
t AS (SELECT sensor, TRY_CAST(f[1] AS DATE) AS day, line_no, list_transform(f[2:145], lambda x: TRY_CAST(x AS DOUBLE)) AS values,
             TRY_CAST(f[146] AS DOUBLE) AS label
      FROM f WHERE len(f) = 146 AND len(list_filter(f[2:146], lambda x: TRY_CAST(x AS DOUBLE) IS NULL)) = 0
        AND TRY_CAST(f[1] AS DATE) IS NOT NULL),
e AS (SELECT unnest(range(1, 146)) AS position, unnest(list_append(values, label)) AS x FROM t)
SELECT CAST(position AS INTEGER) AS position, min(x) AS lo, max(x) AS hi FROM e GROUP BY position
