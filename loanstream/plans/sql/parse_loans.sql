SELECT file_id, line_no,
       address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
       policy_code, term
FROM file_records
