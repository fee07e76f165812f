-- Labelled lines as day, values and label (NULL when absent).
WITH f AS (SELECT file_name, line_no, regexp_extract(file_name, '([^/]+)/[^/]*$', 1) AS sensor, string_split(line, ',') AS f FROM labelled_lines)
SELECT sensor, TRY_CAST(f[1] AS DATE) AS day,
       list_transform(CASE WHEN len(f) = 146 THEN f[2:145] ELSE f[2:] END, lambda x: TRY_CAST(x AS DOUBLE)) AS values,
       CASE WHEN len(f) = 146 THEN TRY_CAST(f[146] AS DOUBLE) END AS next_mean, file_name, line_no
FROM f
