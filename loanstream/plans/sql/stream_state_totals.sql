SELECT state,
       count(*) AS record_count,
       coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total,
       count(*) - count(funded) AS bad_amount_count,
       max(arrived_at) AS last_arrived_at
FROM topic_records
GROUP BY state
