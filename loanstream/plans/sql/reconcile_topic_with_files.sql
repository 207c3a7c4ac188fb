SELECT state,
       count(*) FILTER (side = 'file') AS file_records,
       count(*) FILTER (side = 'topic') AS topic_records,
       coalesce(sum(funded) FILTER (side = 'file'), 0)::DECIMAL(28, 2) AS file_funded,
       coalesce(sum(funded) FILTER (side = 'topic'), 0)::DECIMAL(28, 2) AS topic_funded,
       (topic_funded - file_funded)::DECIMAL(38, 2) AS difference,
       file_records = topic_records AND difference = 0 AS totals_agree
FROM records
GROUP BY state
