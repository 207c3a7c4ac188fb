SELECT file_id, line_no,
       CASE WHEN tokens = [''] AND line <> '' THEN 0 ELSE len(tokens) END AS piece_count,
       len(tokens) >= 52 AS complete
FROM classified
WHERE side = 'file'
