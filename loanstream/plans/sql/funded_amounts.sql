SELECT partition_id, msg_offset, funded_amt, funded AS funded_amount FROM topic_records
