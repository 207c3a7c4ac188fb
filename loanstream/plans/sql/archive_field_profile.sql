WITH names AS (
    SELECT unnest(['address_state', 'annual_income', 'funded_amt', 'grade', 'home_ownership',
                   'int_rate', 'loan_amt', 'policy_code', 'term']) AS column_name
),
counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM loan_archive
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
        policy_code, term
    ))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS blank_count,
       count(cell) AS distinct_count,
       coalesce(sum(n) FILTER (as_number(cell) IS NOT NULL), 0)::BIGINT AS numeric_count,
       max(length(cell)) AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM names
LEFT JOIN counts USING (column_name)
GROUP BY column_name
