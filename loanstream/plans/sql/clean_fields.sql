WITH cells AS (
    SELECT file_id, line_no,
           unnest(['address_state', 'annual_income', 'funded_amt', 'grade', 'home_ownership',
                   'int_rate', 'loan_amt', 'policy_code', 'term']) AS column_name,
           replace(unnest(list_select(tokens, [24, 14, 4, 9, 13, 7, 3, 52, 6])), '"', '') AS token
    FROM file_records
)
SELECT *, cleaned(token) AS value FROM cells WHERE token <> value
