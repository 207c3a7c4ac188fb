SELECT loan_id, version_at, count(*) OVER (PARTITION BY loan_id) AS message_count,
       address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
       policy_code, term
FROM topic_records
WHERE loan_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY loan_id
    ORDER BY version_at DESC, arrived_at DESC, partition_id DESC, msg_offset DESC
) = 1
