WITH seen AS (
    SELECT partition_id, msg_offset, member, loan_id, arrived_at
    FROM topic_records
    WHERE member <> '' AND loan_id <> ''
)
SELECT own.partition_id, own.msg_offset, own.member, own.loan_id,
       count(DISTINCT other.loan_id) AS other_loans,
       min(other.arrived_at) AS first_other_at
FROM seen own
JOIN seen other
  ON other.member = own.member
 AND other.loan_id <> own.loan_id
 AND epoch_us(own.arrived_at) - epoch_us(other.arrived_at) BETWEEN 1 AND 600000000
GROUP BY ALL
