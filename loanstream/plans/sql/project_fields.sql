SELECT file_id, line_no,
       bare[24] AS address_state, bare[14] AS annual_income, bare[4] AS funded_amt,
       bare[9] AS grade, bare[13] AS home_ownership, bare[7] AS int_rate,
       bare[3] AS loan_amt, bare[52] AS policy_code, bare[6] AS term
FROM (SELECT *, [replace(token, '"', '') FOR token IN tokens] AS bare FROM file_records)
