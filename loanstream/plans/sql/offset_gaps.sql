SELECT partition_id,
       lag(msg_offset) OVER in_order + 1 AS gap_start,
       msg_offset - 1 AS gap_end,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_count,
       lag(arrived_at) OVER in_order AS before_at,
       arrived_at AS after_at
FROM loan_messages
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
