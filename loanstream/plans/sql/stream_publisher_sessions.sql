WITH paused AS (
    SELECT *,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
               PARTITION BY msg_key ORDER BY arrived_at
           ) > 60000000 AS after_pause
    FROM topic_lines
    WHERE msg_key IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY msg_key ORDER BY arrived_at) AS burst
    FROM paused
)
SELECT msg_key,
       min(arrived_at) AS session_start,
       max(arrived_at) AS session_end,
       count(*) AS message_count,
       count(*) FILTER (reason = 'header') AS header_count,
       count(*) FILTER (reason = 'footer') AS footer_count,
       count(DISTINCT batch_id) AS batch_count
FROM numbered
GROUP BY msg_key, burst
