WITH rated AS (SELECT * FROM archived WHERE standard AND rate IS NOT NULL),
quartiles AS (
    SELECT upper_grade, term,
           list(rate ORDER BY rate)[(count(*) + 3) // 4] AS q1,
           list(rate ORDER BY rate)[(3 * count(*) + 3) // 4] AS q3
    FROM rated
    GROUP BY upper_grade, term
)
SELECT batch_no, written_at, address_state, funded_amt, upper_grade AS grade, term, rate, q1, q3,
       CASE WHEN rate < q1 - 1.5 * (q3::DECIMAL(28, 2) - q1) THEN 'low'
            WHEN rate > q3 + 1.5 * (q3::DECIMAL(28, 2) - q1) THEN 'high' END AS side
FROM rated
JOIN quartiles USING (upper_grade, term)
WHERE side IS NOT NULL
