SELECT batch_id, record_count FROM topic_batches
