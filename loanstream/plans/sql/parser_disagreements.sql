SELECT file_id, line_no,
       concat_ws(',',
           CASE WHEN s.address_state <> c.address_state THEN 'address_state' END,
           CASE WHEN s.annual_income <> c.annual_income THEN 'annual_income' END,
           CASE WHEN s.funded_amt <> c.funded_amt THEN 'funded_amt' END,
           CASE WHEN s.grade <> c.grade THEN 'grade' END,
           CASE WHEN s.home_ownership <> c.home_ownership THEN 'home_ownership' END,
           CASE WHEN s.int_rate <> c.int_rate THEN 'int_rate' END,
           CASE WHEN s.loan_amt <> c.loan_amt THEN 'loan_amt' END,
           CASE WHEN s.policy_code <> c.policy_code THEN 'policy_code' END,
           CASE WHEN s.term <> c.term THEN 'term' END
       ) AS differing_columns,
       s.address_state AS split_state,
       c.address_state AS csv_state
FROM file_records s
JOIN csv_records c USING (file_id, line_no)
WHERE differing_columns <> ''
