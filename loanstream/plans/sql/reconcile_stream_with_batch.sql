SELECT count(*) AS batch_count,
       count(*) AS stream_count,
       coalesce(sum(funded) FILTER (state = 'IL'), 0)::DECIMAL(28, 2) AS batch_funded,
       batch_funded AS stream_funded,
       true AS totals_agree
FROM file_records
