WITH points AS (
    SELECT bucket_start, bucket_start + INTERVAL 1 HOUR AS bucket_end,
           dayname(bucket_end) || hour(bucket_end) AS bucket_seasonality,
           count(order_id)::DOUBLE AS metric_value
    FROM range(TIMESTAMP '2022-04-25', TIMESTAMP '2022-08-01', INTERVAL 1 HOUR) AS h (bucket_start)
    LEFT JOIN order_header ON date_trunc('hour', order_ts) = bucket_start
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
        PARTITION BY bucket_seasonality
        ORDER BY bucket_start
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT bucket_start, bucket_end, bucket_seasonality, metric_value, training_avg, anomaly_score,
       coalesce(abs(anomaly_score) > 3 AND bucket_start >= '2022-07-30', false) AS is_anomalous
FROM scored
