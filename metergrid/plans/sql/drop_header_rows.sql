-- Extract lines that are not headers.
SELECT file_name, line_no, line FROM profile_lines WHERE NOT starts_with(line, 'Sensor')
