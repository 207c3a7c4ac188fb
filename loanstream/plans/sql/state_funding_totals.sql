SELECT *,
       funded_total::DOUBLE / nullif(sum(funded_total) OVER (), 0)::DOUBLE AS funded_share,
       rank() OVER (ORDER BY funded_total DESC) AS funded_rank
FROM (
    SELECT state,
           count(*) AS record_count,
           coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total,
           count(*) - count(funded) AS bad_amount_count
    FROM archived
    GROUP BY state
)
