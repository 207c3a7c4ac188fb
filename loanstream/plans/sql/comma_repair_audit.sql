SELECT file_id, line_no, repaired,
       len(regexp_extract_all(line, ', ')) AS masked_count,
       len(regexp_extract_all(replace(line, ', ', '|'), '[a-z],')) AS deleted_count,
       CASE WHEN tokens_of(line) = [''] THEN 0 ELSE len(tokens_of(line)) END AS tokens_before,
       CASE WHEN tokens = [''] THEN 0 ELSE len(tokens) END AS tokens_after
FROM classified
WHERE side = 'file' AND repaired <> line
