WITH points AS (
    SELECT bucket_start,
           coalesce(max(date_diff('second', order_ts, loaded_at)), 86400)::DOUBLE AS metric_value
    FROM range(TIMESTAMP '2022-07-18', TIMESTAMP '2022-08-01', INTERVAL 1 DAY)
        AS days (bucket_start)
    LEFT JOIN order_header ON loaded_at::DATE = bucket_start
    GROUP BY 1
), scored AS (
    SELECT *,
           avg(metric_value) OVER so_far AS training_avg,
           count(*) OVER so_far AS training_set_size,
           CASE WHEN count(*) OVER so_far = 1 THEN NULL
                WHEN min(metric_value) OVER so_far = max(metric_value) OVER so_far THEN 0
                ELSE stddev_samp(metric_value) OVER so_far END AS training_stddev,
           CASE WHEN training_stddev = 0 THEN 0
                ELSE round((metric_value - training_avg) / training_stddev, 6) END AS anomaly_score
    FROM points
    WINDOW so_far AS (
        ORDER BY bucket_start
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT bucket_start, metric_value, training_avg, anomaly_score,
       coalesce(anomaly_score > 3 AND bucket_start >= '2022-07-30', false) AS is_anomalous
FROM scored
