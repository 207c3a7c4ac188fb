SELECT ((('0x' || md5(file_id::VARCHAR)[:7])::BIGINT + (line_no - 1) // 1000) % 16)::INT
           AS partition_id,
       count(*) AS message_count,
       count(DISTINCT file_id) AS file_count,
       sum(strlen(line))::BIGINT AS value_bytes
FROM loan_file_lines
GROUP BY ALL
