SELECT state, upper_grade AS grade, ownership AS home_ownership,
       count(*) AS record_count,
       coalesce(sum(requested), 0)::DECIMAL(28, 2) AS requested_total,
       coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total
FROM (SELECT *, coalesce(ascii_upper(home_ownership), '') AS ownership FROM archived)
GROUP BY CUBE (state, upper_grade, ownership)
