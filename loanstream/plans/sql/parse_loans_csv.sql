SELECT file_id, line_no,
       address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
       policy_code, term
FROM csv_records
WHERE side = 'file' AND coalesce(reason, '') NOT IN ('header', 'footer')
