WITH writes AS (
    SELECT written_at, batch_no,
           count(*) AS record_count,
           coalesce(sum(funded) FILTER (state = 'IL'), 0)::DECIMAL(28, 2) AS funded_total,
           count(*) FILTER (state = 'IL' AND funded IS NULL) AS bad_amount_count
    FROM archived
    GROUP BY ALL
)
SELECT written_at, batch_no, row_number() OVER so_far AS batch_number,
       record_count, funded_total, bad_amount_count,
       (sum(record_count) OVER so_far)::BIGINT AS cumulative_count,
       sum(funded_total) OVER so_far AS cumulative_funded,
       '$' || sum(funded_total) OVER so_far AS funded_text
FROM writes
WINDOW so_far AS (ORDER BY written_at, batch_no)
