WITH limits AS (
    SELECT state, list(income ORDER BY income)[(99 * count(*) + 99) // 100] AS income_limit
    FROM archived
    WHERE income IS NOT NULL
    GROUP BY state
)
SELECT partition_id, msg_offset, loan_id, state, as_number(annual_income) AS income, income_limit
FROM topic_records
JOIN limits USING (state)
WHERE income > income_limit
