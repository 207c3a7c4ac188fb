WITH counts AS (
    SELECT letter AS grade,
           (SELECT count(*) FROM archived WHERE upper_grade = letter) AS archive_count,
           (SELECT count(*) FROM topic_records WHERE ascii_upper(grade) = letter) AS topic_count
    FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G']) AS letter)
),
shares AS (
    SELECT *,
           (archive_count + 1) / (sum(archive_count) OVER () + 7) AS archive_share,
           (topic_count + 1) / (sum(topic_count) OVER () + 7) AS topic_share
    FROM counts
),
drifts AS (
    SELECT *, (topic_share - archive_share) * ln(topic_share / archive_share) AS drift FROM shares
)
SELECT *, sum(drift) OVER () AS total_drift FROM drifts
