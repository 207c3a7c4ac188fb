SELECT batch_start,
       CASE WHEN record_count > 0
            THEN count(*) FILTER (record_count > 0) OVER (ORDER BY batch_start) END AS batch_number,
       * EXCLUDE (batch_start)
FROM (
    SELECT batch_start,
           count(*) AS message_count,
           count(*) FILTER (reason IS NULL) AS record_count,
           count(*) FILTER (reason = 'null_payload') AS null_count,
           count(*) FILTER (reason = 'empty') AS empty_count,
           count(*) FILTER (reason = 'header') AS header_count,
           count(*) FILTER (reason = 'footer') AS footer_count,
           count(*) FILTER (reason = 'short') AS short_count
    FROM topic_lines
    GROUP BY batch_start
)
