SELECT *, epoch_us(high_mark) - epoch_us(created_at) AS behind_micros
FROM (
    SELECT partition_id, msg_offset, msg_key, created_at,
           max(created_at) OVER (
               PARTITION BY partition_id ORDER BY msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS high_mark
    FROM loan_messages
)
WHERE behind_micros > 120000000
