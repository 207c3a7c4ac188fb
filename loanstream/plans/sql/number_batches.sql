SELECT batch_id, b.record_count, batch_number
FROM topic_batches b
LEFT JOIN topic_report USING (batch_id)
