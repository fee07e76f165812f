-- Extract lines that are short, long or hold empty values.
WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM profile_lines WHERE NOT starts_with(line, 'Sensor')),
d AS (SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields,
             CAST(len(list_filter(f[3:], lambda x: x = '')) AS INTEGER) AS n_empty FROM f)
SELECT file_name, line_no, n_fields, n_empty,
       CASE WHEN n_fields < 146 THEN 'short' WHEN n_fields > 146 THEN 'long' WHEN n_empty > 0 THEN 'empty_values' END AS defect
FROM d WHERE n_fields <> 146 OR n_empty > 0
