WITH owned AS (
    SELECT *, (
        SELECT run_id FROM consumer_runs
        WHERE started_at <= written_at AND (stopped_at IS NULL OR written_at < stopped_at)
        ORDER BY started_at, run_id
        LIMIT 1
    ) AS run_id
    FROM archived
)
SELECT run_id, batch_no,
       count(*) AS record_count,
       coalesce(sum(funded) FILTER (state = 'IL'), 0)::DECIMAL(28, 2) AS funded_total,
       min(written_at) AS first_written_at,
       count(*) OVER (PARTITION BY batch_no) AS runs_in_folder
FROM owned
GROUP BY run_id, batch_no
