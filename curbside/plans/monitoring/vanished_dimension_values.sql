WITH runs (run_time, first_day) AS (
    VALUES (TIMESTAMP '2022-06-01', TIMESTAMP '2022-05-18'), ('2022-07-18', '2022-07-04'),
           ('2022-07-31', '2022-07-18'), ('2022-08-01', '2022-07-30')
), measured_days AS (
    SELECT run_time, unnest(range(first_day, run_time, INTERVAL 1 DAY)) AS bucket_start FROM runs
), counted AS (
    SELECT run_time, bucket_start,
           coalesce(truck_id::TEXT, 'NULL') || '; ' || coalesce(order_channel, 'NULL')
               AS dimension_value,
           count(*)::DOUBLE AS n
    FROM measured_days JOIN order_header ON order_ts::DATE = bucket_start AND loaded_at < run_time
    GROUP BY ALL
), zeros AS (
    SELECT DISTINCT later.run_time, later.bucket_start, dimension_value, 0
    FROM measured_days AS later JOIN counted
      ON counted.run_time < later.run_time AND counted.bucket_start <= later.bucket_start
), points AS (
    SELECT dimension_value, bucket_start, last(n ORDER BY run_time, n) AS metric_value
    FROM (FROM counted UNION ALL FROM zeros)
    WHERE bucket_start >= '2022-07-18'
    GROUP BY ALL
), scored AS (
    SELECT *,
           avg(metric_value) OVER so_far AS training_avg,
           CASE WHEN count(*) OVER so_far = 1 THEN NULL
                WHEN min(metric_value) OVER so_far = max(metric_value) OVER so_far THEN 0
                ELSE round((metric_value - training_avg) / stddev_samp(metric_value) OVER so_far, 6)
           END AS anomaly_score
    FROM points
    WINDOW so_far AS (PARTITION BY dimension_value ORDER BY bucket_start)
)
SELECT *, coalesce(abs(anomaly_score) > 3 AND bucket_start >= '2022-07-30', false) AS is_anomalous
FROM scored
