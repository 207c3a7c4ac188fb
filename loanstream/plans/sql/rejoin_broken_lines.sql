WITH quoted AS (
    SELECT file_id, line_no,
           len(regexp_extract_all(line, '"')) % 2 = 1 AS odd,
           starts_with(line, '"') AS leading_quote
    FROM loan_file_lines
    WHERE contains(line, '"')
),
torn AS (
    SELECT file_id, line_no AS first_line_no, lead(line_no) OVER in_order AS last_line_no
    FROM quoted
    WINDOW in_order AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY odd AND leading_quote AND lead(odd AND NOT leading_quote) OVER in_order
)
SELECT torn.*, count(*) AS piece_count, string_agg(line, ' ' ORDER BY line_no) AS joined_line
FROM torn
JOIN loan_file_lines l
  ON l.file_id = torn.file_id AND l.line_no BETWEEN first_line_no AND last_line_no
GROUP BY ALL
