SELECT partition_id, msg_offset,
       address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
       policy_code, term
FROM topic_records
WHERE state = 'IL'
