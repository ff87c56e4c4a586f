SELECT *, date_diff('second', run_started_at, run_completed_at) AS run_execution_time
FROM (
    SELECT invocation.job_name AS name, invocation.job_id AS id, invocation.job_run_id AS run_id,
           min(try_strptime(invocation.run_started_at, '%Y-%m-%d %H:%M:%S')) AS run_started_at,
           max(try_strptime(invocation.run_completed_at, '%Y-%m-%d %H:%M:%S')) AS run_completed_at
    FROM run_results
    WHERE invocation.job_id IS NOT NULL
    GROUP BY 1, 2, 3
)
