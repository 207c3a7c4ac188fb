SELECT state,
       (row_number() OVER (
           PARTITION BY state ORDER BY funded DESC, rate DESC NULLS LAST, written_at, batch_no
       ))::INTEGER AS place,
       funded AS funded_amount, rate, written_at, batch_no
FROM archived
WHERE funded IS NOT NULL
QUALIFY place <= 10
