-- Each distinct non-empty line with its copies and first occurrence.
SELECT line, count(*) AS copies, arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM reading_lines WHERE line <> '' GROUP BY line
