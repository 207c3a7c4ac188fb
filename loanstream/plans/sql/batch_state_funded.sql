SELECT batch_id, state_count, funded_total FROM topic_batches
