SELECT (SELECT count(*) FROM loan_file_lines) AS line_count,
       count(*) AS record_count,
       (SELECT count(*) FROM loan_file_lines) - count(*) AS rejected_count,
       count(*) FILTER (state = 'IL') AS state_count,
       coalesce(sum(funded) FILTER (state = 'IL'), 0)::DECIMAL(28, 2) AS funded_total,
       count(*) FILTER (state = 'IL' AND funded IS NULL) AS bad_amount_count,
       '$' || funded_total AS funded_text
FROM file_records
