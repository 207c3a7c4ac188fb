SELECT file_id, line_no, replace(line, ', ', '|') AS line FROM loan_file_lines
