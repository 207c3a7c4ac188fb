SELECT batch_id, batch_start, count(*) AS message_count FROM topic_lines GROUP BY ALL
