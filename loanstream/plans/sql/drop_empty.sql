SELECT file_id, line_no, line FROM loan_file_lines WHERE line <> ''
