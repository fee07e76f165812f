-- Labelled lines that carry a label.
WITH f AS (SELECT file_name, line_no, regexp_extract(file_name, '([^/]+)/[^/]*$', 1) AS sensor, string_split(line, ',') AS f FROM labelled_lines)
SELECT sensor, TRY_CAST(f[1] AS DATE) AS day, list_transform(f[2:145], lambda x: TRY_CAST(x AS DOUBLE)) AS values,
       TRY_CAST(f[146] AS DOUBLE) AS next_mean
FROM f WHERE len(f) = 146 AND TRY_CAST(f[146] AS DOUBLE) IS NOT NULL
