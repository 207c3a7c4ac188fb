WITH flagged AS (
    SELECT partition_id, msg_offset, s.next_offset AS start_offset, r.side, r.state, r.funded,
           coalesce(msg_offset >= s.next_offset, true) AS replayed
    FROM loan_messages
    LEFT JOIN (SELECT * FROM saved_offsets WHERE group_name = 'loan-ingest') s USING (partition_id)
    LEFT JOIN topic_records r USING (partition_id, msg_offset)
)
SELECT partition_id,
       start_offset,
       count(*) FILTER (replayed) AS message_count,
       count(side) FILTER (replayed) AS record_count,
       coalesce(sum(funded) FILTER (replayed AND state = 'IL'), 0)::DECIMAL(28, 2) AS funded_total,
       coalesce(max(msg_offset) FILTER (replayed) + 1, start_offset) AS next_offset
FROM flagged
GROUP BY partition_id, start_offset
