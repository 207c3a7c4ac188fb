WITH issued AS (
    SELECT state, funded, cleaned(tokens[16]) AS month_text FROM file_records
),
months AS (
    SELECT state,
           try_strptime(month_text, '%b-%Y')::DATE AS issue_month,
           count(*) AS record_count,
           coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total
    FROM issued
    WHERE regexp_full_match(
        month_text, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-(19|2[0-9])[0-9]{2}'
    )
    GROUP BY ALL
)
SELECT m.*,
       coalesce(earlier.funded_total, 0) AS previous_funded,
       sum(m.funded_total) OVER (PARTITION BY m.state ORDER BY m.issue_month) AS cumulative_funded
FROM months m
LEFT JOIN months earlier
  ON earlier.state = m.state AND earlier.issue_month + INTERVAL 1 MONTH = m.issue_month
