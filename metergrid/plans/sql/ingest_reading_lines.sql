-- Valid trimmed reading lines as typed readings.
WITH f AS (SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f FROM reading_lines)
SELECT file_name, line_no, f[1] AS sensor, CAST(f[2] AS TIMESTAMP) AS ts, CAST(f[3] AS DOUBLE) AS value
FROM f
WHERE len(f) >= 3 AND f[1] <> '' AND lower(f[1]) <> 'sensor'
  AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND TRY_CAST(f[2] AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
