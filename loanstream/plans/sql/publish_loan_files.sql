SELECT file_id, line_no, line AS msg_value FROM loan_file_lines
