WITH footers AS (
    SELECT file_id, line_no,
           regexp_extract(line, '(?s)^Total amount funded in policy code ([0-9]+):(.*)$',
                          ['code', 'figure']) AS part
    FROM loan_file_lines
),
stated AS (
    SELECT file_id, part.code AS policy_code, as_number(part.figure) AS stated_total
    FROM footers
    WHERE part.code <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id, part.code ORDER BY line_no DESC) = 1
),
parsed AS (
    SELECT file_id, policy_code, count(*) AS size, sum(funded) AS funded
    FROM file_records
    GROUP BY ALL
)
SELECT file_id, policy_code, stated_total,
       coalesce(size, 0) AS record_count,
       coalesce(funded, 0)::DECIMAL(28, 2) AS parsed_total,
       (stated_total - parsed_total)::DECIMAL(38, 2) AS difference
FROM stated
FULL JOIN parsed USING (file_id, policy_code)
