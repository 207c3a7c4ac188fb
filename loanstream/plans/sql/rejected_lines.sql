SELECT partition_id, msg_offset, msg_value, reason FROM topic_lines WHERE reason IS NOT NULL
