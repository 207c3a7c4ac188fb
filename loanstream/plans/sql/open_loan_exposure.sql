WITH loss_rates AS (
    SELECT grade,
           (sum(funded) - sum(principal_paid) - sum(recoveries))::DOUBLE
               / nullif(sum(funded), 0)::DOUBLE AS loss_rate
    FROM loan_payments
    WHERE closed AND list_count([funded, principal_owed, principal_paid, recoveries]) = 4
    GROUP BY grade
)
SELECT state,
       grade,
       count(*) AS open_count,
       sum(principal_owed)::DECIMAL(28, 2) AS exposure,
       exposure::DOUBLE * loss_rate AS expected_loss
FROM loan_payments
LEFT JOIN loss_rates USING (grade)
WHERE NOT closed AND list_count([funded, principal_owed, principal_paid, recoveries]) = 4
GROUP BY state, grade, loss_rate
