SELECT batch_start, batch_number, record_count, funded_total, bad_amount_count, cumulative_count,
       cumulative_funded, '$' || cumulative_funded AS funded_text
FROM topic_report
