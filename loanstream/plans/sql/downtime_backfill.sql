SELECT partition_id, msg_offset,
       (SELECT min(started_at) FROM consumer_runs WHERE started_at > arrived_at) AS resumed_at,
       address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt,
       policy_code, term
FROM topic_records
WHERE NOT EXISTS (
    SELECT * FROM consumer_runs
    WHERE started_at <= arrived_at AND (stopped_at IS NULL OR arrived_at < stopped_at)
)
