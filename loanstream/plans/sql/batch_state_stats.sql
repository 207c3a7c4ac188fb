SELECT batch_start,
       state,
       count(*) AS record_count,
       coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total,
       count(*) - count(funded) AS bad_amount_count,
       (sum(count(*)) OVER so_far)::BIGINT AS cumulative_count,
       sum(coalesce(sum(funded), 0)) OVER so_far AS cumulative_funded
FROM topic_records
GROUP BY batch_start, state
WINDOW so_far AS (PARTITION BY state ORDER BY batch_start)
