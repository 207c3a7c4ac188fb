SELECT to_timestamp((epoch_us(version_at) // 60000000 - back) * 60) AS window_start,
       to_timestamp((epoch_us(version_at) // 60000000 - back + 5) * 60) AS window_end,
       state,
       count(*) AS record_count,
       coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total
FROM (SELECT *, unnest(range(5)) AS back FROM topic_records)
WHERE epoch_us(arrived_at) - epoch_us(version_at) <= 600000000
GROUP BY ALL
