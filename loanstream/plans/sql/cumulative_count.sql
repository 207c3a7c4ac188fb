SELECT batch_id, cumulative_count FROM topic_report
