SELECT decile,
       count(*) AS loan_count,
       min(income) AS min_income,
       max(income) AS max_income,
       sum(funded)::DECIMAL(28, 2) AS funded_total,
       sum(funded)::DOUBLE / sum(income)::DOUBLE AS loan_to_income
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY income) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM archived
    WHERE income > 0 AND funded > 0
)
GROUP BY decile
