WITH runs (run_time, measured_from) AS (
    VALUES (TIMESTAMP '2022-07-24', TIMESTAMP '2022-07-10'),
           (TIMESTAMP '2022-07-25', TIMESTAMP '2022-07-23'),
           (TIMESTAMP '2022-07-29', TIMESTAMP '2022-07-25'),
           (TIMESTAMP '2022-08-01', TIMESTAMP '2022-07-29')
), days AS (
    SELECT bucket_start, max(run_time) AS updated_at, count(*)::INT AS times_measured
    FROM (
        SELECT run_time, unnest(range(measured_from, run_time, INTERVAL 1 DAY)) AS bucket_start
        FROM runs
    )
    GROUP BY 1
)
SELECT bucket_start, count(order_id)::DOUBLE AS metric_value, updated_at, times_measured
FROM days LEFT JOIN order_header ON order_ts::DATE = bucket_start AND loaded_at < updated_at
GROUP BY ALL
