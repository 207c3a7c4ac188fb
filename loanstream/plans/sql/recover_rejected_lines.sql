SELECT partition_id, msg_offset, reason,
       address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
       policy_code, term
FROM csv_records
WHERE side = 'topic' AND reason IS NOT NULL AND fields[2] <> 'member_id'
