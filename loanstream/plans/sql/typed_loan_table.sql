WITH typed AS (
    SELECT batch_no,
           CASE WHEN regexp_full_match(state, '[A-Z]{2}') THEN state END AS address_state,
           income AS annual_income,
           funded AS funded_amt,
           CASE WHEN graded THEN upper_grade END AS grade,
           home_ownership,
           rate AS int_rate,
           requested AS loan_amt,
           policy_code,
           CASE WHEN regexp_full_match(ascii_upper(term), '[0-9]{1,3} MONTHS')
                THEN split_part(term, ' ', 1)::INTEGER END AS term
    FROM archived
)
SELECT *,
       concat_ws(',',
           CASE WHEN address_state IS NULL THEN 'address_state' END,
           CASE WHEN annual_income IS NULL THEN 'annual_income' END,
           CASE WHEN funded_amt IS NULL THEN 'funded_amt' END,
           CASE WHEN grade IS NULL THEN 'grade' END,
           CASE WHEN int_rate IS NULL THEN 'int_rate' END,
           CASE WHEN loan_amt IS NULL THEN 'loan_amt' END,
           CASE WHEN term IS NULL THEN 'term' END
       ) AS failed_columns
FROM typed
