SELECT coalesce(ascii_upper(policy_code), '') AS policy_code,
       upper_grade AS grade,
       count(*) AS loan_count,
       count(*) FILTER (funded < requested) AS short_count,
       count(*) FILTER (funded > requested) AS over_count,
       coalesce(sum(requested - funded) FILTER (funded < requested), 0)::DECIMAL(28, 2)
           AS shortfall_total,
       sum(funded)::DOUBLE / sum(requested)::DOUBLE AS funded_ratio
FROM archived
WHERE requested > 0 AND funded >= 0
GROUP BY 1, 2
