SELECT batch_no,
       address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
       policy_code, term, funded AS funded_amount
FROM archived
WHERE state = 'IL'
