WITH last_records AS (
    SELECT ascii_upper(grade) AS grade,
           cleaned(tokens[16]) AS issued,
           cleaned(tokens[46]) AS last_paid,
           cleaned(tokens[17]) AS status
    FROM file_records
    WHERE loan_id <> ''
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY file_id DESC, line_no DESC) = 1
),
loans AS (
    SELECT year(try_strptime(issued, '%b-%Y'))::INT AS issue_year, grade, status,
           date_diff('month', try_strptime(issued, '%b-%Y'), try_strptime(last_paid, '%b-%Y'))::INT
               AS age_months
    FROM last_records
    WHERE grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
      AND regexp_full_match(
          issued || ' ' || last_paid || ' ',
          '((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-(19|2[0-9])[0-9]{2} ){2}'
      )
),
ages AS (
    SELECT issue_year, grade, age_months,
           sum(count(*)) OVER (PARTITION BY issue_year, grade ORDER BY age_months DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (status = 'Charged Off') AS charged_off
    FROM loans
    WHERE age_months >= 0
    GROUP BY issue_year, grade, age_months
)
SELECT *,
       1 - product(1 - charged_off / at_risk)
           OVER (PARTITION BY issue_year, grade ORDER BY age_months) AS cumulative_risk
FROM ages
