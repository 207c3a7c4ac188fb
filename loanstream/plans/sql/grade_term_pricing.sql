SELECT upper_grade AS grade, term,
       count(*) AS loan_count,
       sum(funded)::DECIMAL(28, 2) AS funded_total,
       sum(rate::DOUBLE * funded::DOUBLE) / sum(funded)::DOUBLE AS weighted_rate,
       min(rate) AS min_rate,
       list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate,
       max(rate) AS max_rate
FROM archived
WHERE standard AND rate IS NOT NULL AND funded > 0
GROUP BY upper_grade, term
