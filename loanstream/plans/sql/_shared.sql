-- Tables that the other files select from. They follow the parsing rules word for word, with none
-- of the shortcuts of the Spark code. Lists count from 1 here, so field n is element n + 1.
WITH any_lines AS NOT MATERIALIZED (
    SELECT 'file' AS side, file_id, line_no, line FROM loan_file_lines
    UNION ALL BY NAME
    SELECT 'topic' AS side, *, msg_value AS line FROM loan_messages
),
repaired_lines AS NOT MATERIALIZED (
    SELECT *, repaired_text(line) AS repaired FROM any_lines
),
classified AS NOT MATERIALIZED (
    SELECT *,
           tokens_of(repaired) AS tokens,
           CASE WHEN line IS NULL THEN 'null_payload'
                WHEN line = '' THEN 'empty'
                WHEN contains(line, 'member_id') THEN 'header'
                WHEN contains(line, 'Total amount funded in policy code') THEN 'footer'
                WHEN len(tokens) < 52 THEN 'short' END AS reason,
           epoch_us(arrived_at) // 20000000 AS batch_id,
           to_timestamp(batch_id * 20) AS batch_start
    FROM repaired_lines
),
records AS NOT MATERIALIZED (
    SELECT *,
           cleaned(tokens[24]) AS address_state,
           cleaned(tokens[14]) AS annual_income,
           cleaned(tokens[4]) AS funded_amt,
           cleaned(tokens[9]) AS grade,
           cleaned(tokens[13]) AS home_ownership,
           cleaned(tokens[7]) AS int_rate,
           cleaned(tokens[3]) AS loan_amt,
           cleaned(tokens[52]) AS policy_code,
           cleaned(tokens[6]) AS term,
           cleaned(tokens[1]) AS loan_id,
           cleaned(tokens[2]) AS member,
           ascii_upper(address_state) AS state,
           as_number(funded_amt) AS funded,
           coalesce(created_at, arrived_at) AS version_at
    FROM classified
    WHERE reason IS NULL
),
file_records AS NOT MATERIALIZED (SELECT * FROM records WHERE side = 'file'),
topic_records AS NOT MATERIALIZED (SELECT * FROM records WHERE side = 'topic'),
topic_lines AS NOT MATERIALIZED (SELECT * FROM classified WHERE side = 'topic'),
loan_payments AS NOT MATERIALIZED (
    SELECT state,
           ascii_upper(grade) AS grade,
           cleaned(tokens[17]) IN ('Fully Paid', 'Charged Off') AS closed,
           funded,
           [cleaned(token) FOR token IN tokens[37:45]] AS payments,
           as_number(payments[1]) AS principal_owed,
           as_number(payments[5]) AS principal_paid,
           as_number(payments[6]) AS interest_paid,
           as_number(payments[7]) AS late_fees,
           as_number(payments[8]) AS recoveries,
           as_number(payments[9]) AS recovery_fees
    FROM (
        SELECT * FROM file_records
        WHERE loan_id <> ''
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY file_id DESC, line_no DESC) = 1
    )
    WHERE regexp_full_match(grade, '[A-Ga-g]') AND regexp_full_match(state, '[A-Z]{2}')
),
csv_lines AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))*')
                THEN [cleaned(field) FOR field IN
                      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1)]
           END AS fields
    FROM classified
),
csv_records AS NOT MATERIALIZED (
    SELECT *,
           fields[24] AS address_state, fields[14] AS annual_income, fields[4] AS funded_amt,
           fields[9] AS grade, fields[13] AS home_ownership, fields[7] AS int_rate,
           fields[3] AS loan_amt, fields[52] AS policy_code, fields[6] AS term
    FROM csv_lines
    WHERE len(fields) >= 52
),
topic_batches AS NOT MATERIALIZED (
    SELECT batch_id,
           batch_start,
           count(r.side) AS record_count,
           count(*) FILTER (state = 'IL') AS state_count,
           coalesce(sum(funded) FILTER (state = 'IL'), 0)::DECIMAL(28, 2) AS funded_total,
           count(*) FILTER (state = 'IL' AND funded IS NULL) AS bad_amount_count
    FROM (SELECT DISTINCT batch_id, batch_start FROM topic_lines)
    LEFT JOIN topic_records r USING (batch_id, batch_start)
    GROUP BY batch_id, batch_start
),
topic_report AS NOT MATERIALIZED (
    SELECT *,
           row_number() OVER so_far AS batch_number,
           (sum(record_count) OVER so_far)::BIGINT AS cumulative_count,
           sum(funded_total) OVER so_far AS cumulative_funded
    FROM topic_batches
    WHERE record_count > 0
    WINDOW so_far AS (ORDER BY batch_id)
),
archived AS NOT MATERIALIZED (
    SELECT *,
           coalesce(ascii_upper(address_state), '') AS state,
           coalesce(ascii_upper(grade), '') AS upper_grade,
           as_number(funded_amt) AS funded,
           as_number(loan_amt) AS requested,
           as_number(annual_income) AS income,
           as_number(int_rate) AS rate,
           upper_grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AS graded,
           graded AND term IN ('36 months', '60 months') AS standard
    FROM loan_archive
),
saved_offsets AS NOT MATERIALIZED (
    SELECT group_name, partition_id, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, partition_id
        ORDER BY committed_at DESC, next_offset DESC NULLS LAST
    ) = 1
)
