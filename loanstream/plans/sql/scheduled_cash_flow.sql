WITH RECURSIVE loans AS (
    SELECT upper_grade AS grade, left(term, 2)::INTEGER AS months, rate::DOUBLE / 1200 AS r,
           count(*) AS size, sum(funded)::DOUBLE AS lent
    FROM archived
    WHERE standard AND funded > 0 AND rate BETWEEN 0 AND 100
    GROUP BY ALL
),
schedule AS (
    SELECT grade, months, r, size, 1 AS month_no, lent AS balance,
           CASE WHEN r = 0 THEN lent / months ELSE lent * r / (1 - pow(1 + r, -months)) END
               AS payment
    FROM loans
    UNION ALL
    SELECT grade, months, r, size, month_no + 1, balance * (1 + r) - payment, payment
    FROM schedule
    WHERE month_no < months
)
SELECT grade, month_no,
       sum(size)::BIGINT AS loan_count,
       sum(balance) AS opening_balance,
       sum(balance * r) AS interest_due,
       sum(payment - balance * r) AS principal_due
FROM schedule
GROUP BY grade, month_no
