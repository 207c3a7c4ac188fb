SELECT file_id, line_no, repaired_text(line) AS line FROM loan_file_lines
