WITH current_records AS (
    SELECT *, cleaned(tokens[17]) AS status
    FROM topic_records
    WHERE loan_id <> ''
    QUALIFY version_at = max(version_at) OVER (
        PARTITION BY loan_id ORDER BY arrived_at, partition_id, msg_offset
    )
)
SELECT partition_id, msg_offset, loan_id, member, status,
       lag(status) OVER (
           PARTITION BY loan_id ORDER BY arrived_at, partition_id, msg_offset
       ) AS previous_status
FROM current_records
QUALIFY status IN ('In Grace', 'Late', 'Charged Off') AND status IS DISTINCT FROM previous_status
