SELECT line,
       count(*) FILTER (side = 'file') AS line_count,
       count(*) FILTER (side = 'topic') AS message_count,
       CASE WHEN line_count = 0 THEN 'unknown'
            WHEN message_count < line_count THEN 'lost'
            ELSE 'repeated' END AS status,
       min(file_id) AS first_file_id
FROM any_lines
WHERE line IS NOT NULL
GROUP BY line
HAVING line_count <> message_count
