WITH writes AS (
    SELECT written_at, batch_no,
           count(*) AS record_count,
           coalesce(sum(funded) FILTER (state = 'IL'), 0)::DECIMAL(28, 2) AS funded_total,
           list_sort(list([address_state, annual_income, funded_amt, grade, home_ownership,
                           int_rate, loan_amt, policy_code, term])) AS contents
    FROM archived
    GROUP BY written_at, batch_no
)
SELECT written_at, batch_no,
       first_value(written_at) OVER alike AS original_written_at,
       first_value(batch_no) OVER alike AS original_batch_no,
       record_count, funded_total
FROM writes
WINDOW alike AS (PARTITION BY contents ORDER BY written_at, batch_no)
QUALIFY row_number() OVER alike > 1
