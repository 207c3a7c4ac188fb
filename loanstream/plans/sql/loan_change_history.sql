WITH changes AS (
    SELECT *, [address_state, funded_amt, int_rate] AS terms
    FROM topic_records
    WHERE loan_id <> ''
    QUALIFY terms IS DISTINCT FROM lag([address_state, funded_amt, int_rate]) OVER (
        PARTITION BY loan_id ORDER BY version_at, arrived_at, partition_id, msg_offset
    )
)
SELECT loan_id, row_number() OVER in_order AS version_no, address_state, funded_amt, int_rate,
       version_at AS valid_from, lead(version_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY loan_id ORDER BY version_at, arrived_at, partition_id, msg_offset)
