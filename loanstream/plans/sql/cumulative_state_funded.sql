SELECT batch_id, cumulative_funded FROM topic_report
