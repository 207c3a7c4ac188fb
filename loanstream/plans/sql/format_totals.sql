SELECT batch_id, '$' || funded_total AS funded_text FROM topic_batches
