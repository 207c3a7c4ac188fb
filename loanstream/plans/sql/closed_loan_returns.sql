WITH grades AS (
    SELECT grade,
           count(*) AS loan_count,
           sum(funded)::DECIMAL(28, 2) AS funded_total,
           sum(principal_paid)::DECIMAL(28, 2) AS principal_paid,
           sum(interest_paid)::DECIMAL(28, 2) AS interest_paid,
           sum(late_fees)::DECIMAL(28, 2) AS late_fees,
           sum(recoveries)::DECIMAL(28, 2) AS recoveries,
           sum(recovery_fees)::DECIMAL(28, 2) AS recovery_fees
    FROM loan_payments
    WHERE closed
      AND list_count([funded, principal_paid, interest_paid, late_fees, recoveries, recovery_fees]) = 6
    GROUP BY grade
)
SELECT *,
       (principal_paid + interest_paid + late_fees + recoveries - recovery_fees - funded_total)
           ::DECIMAL(38, 2) AS net_gain,
       net_gain::DOUBLE / nullif(funded_total, 0)::DOUBLE AS net_return
FROM grades
