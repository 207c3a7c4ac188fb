WITH headers AS (
    SELECT file_id, line_no, [cleaned(piece) FOR piece IN string_split(line, ',')] AS names
    FROM loan_file_lines
    WHERE list_contains(names, 'member_id')
),
first_headers AS (
    SELECT file_id, count(*) AS size, min(line_no) AS header_line_no,
           arg_min(names, line_no) AS names
    FROM headers
    GROUP BY file_id
)
SELECT file_id,
       coalesce(size, 0) AS header_count,
       header_line_no,
       len(names) AS field_count,
       CASE WHEN size > 0 THEN concat_ws(',',
           CASE WHEN names[24] IS DISTINCT FROM 'address_state' THEN 'address_state' END,
           CASE WHEN names[14] IS DISTINCT FROM 'annual_income' THEN 'annual_income' END,
           CASE WHEN names[4] IS DISTINCT FROM 'funded_amt' THEN 'funded_amt' END,
           CASE WHEN names[9] IS DISTINCT FROM 'grade' THEN 'grade' END,
           CASE WHEN names[13] IS DISTINCT FROM 'home_ownership' THEN 'home_ownership' END,
           CASE WHEN names[7] IS DISTINCT FROM 'int_rate' THEN 'int_rate' END,
           CASE WHEN names[3] IS DISTINCT FROM 'loan_amt' THEN 'loan_amt' END,
           CASE WHEN names[52] IS DISTINCT FROM 'policy_code' THEN 'policy_code' END,
           CASE WHEN names[6] IS DISTINCT FROM 'term' THEN 'term' END
       ) END AS moved_columns,
       CASE WHEN size IS NULL THEN 'no_header' WHEN moved_columns <> '' THEN 'drifted' ELSE 'ok' END
           AS status
FROM (SELECT DISTINCT file_id FROM loan_file_lines)
LEFT JOIN first_headers USING (file_id)
