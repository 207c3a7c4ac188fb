WITH titles AS (SELECT cleaned(tokens[11]) AS title FROM topic_records)
SELECT ascii_lower(title) AS job_title,
       count(*) AS estimated_count,
       (sum(count(*)) OVER ())::BIGINT AS titled_count
FROM titles
WHERE title <> ''
GROUP BY job_title
QUALIFY estimated_count * 100 >= titled_count
