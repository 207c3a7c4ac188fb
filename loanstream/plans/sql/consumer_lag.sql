SELECT group_name, partition_id, next_offset,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS pending_count,
       min(arrived_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_pending_at
FROM (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM loan_messages
)
LEFT JOIN saved_offsets USING (group_name, partition_id)
GROUP BY ALL
