SELECT state,
       count(*) AS distinct_count,
       sum(copies - 1)::BIGINT AS repeat_count,
       coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total,
       coalesce(sum(funded::DECIMAL(28, 2) * (copies - 1)::INTEGER), 0)::DECIMAL(28, 2)
           AS repeated_funded
FROM (SELECT state, funded, count(*) AS copies FROM topic_records GROUP BY line, state, funded)
GROUP BY state
