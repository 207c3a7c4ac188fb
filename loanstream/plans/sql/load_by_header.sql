WITH lines AS (
    SELECT file_id, line_no, fields, list_contains(fields, 'member_id') AS is_header
    FROM csv_lines
    WHERE side = 'file' AND fields IS NOT NULL
),
headers AS (
    SELECT file_id, line_no,
           [coalesce(list_position(fields, name), 0) FOR name IN [
               'address_state', 'annual_income', 'funded_amt', 'grade', 'home_ownership',
               'int_rate', 'loan_amt', 'policy_code', 'term'
           ]] AS places
    FROM lines
    WHERE is_header
),
placed AS (
    SELECT l.file_id, l.line_no, l.fields,
           coalesce(h.places, [24, 14, 4, 9, 13, 7, 3, 52, 6]) AS p
    FROM lines l
    ASOF LEFT JOIN headers h ON l.file_id = h.file_id AND l.line_no > h.line_no
    WHERE NOT l.is_header
)
SELECT file_id, line_no,
       fields[p[1]] AS address_state, fields[p[2]] AS annual_income, fields[p[3]] AS funded_amt,
       fields[p[4]] AS grade, fields[p[5]] AS home_ownership, fields[p[6]] AS int_rate,
       fields[p[7]] AS loan_amt, fields[p[8]] AS policy_code, fields[p[9]] AS term
FROM placed
WHERE list_min(p) > 0 AND list_max(p) <= len(fields)
