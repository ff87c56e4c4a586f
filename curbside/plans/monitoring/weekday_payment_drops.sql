WITH points AS (
    SELECT bucket_start, count(transaction_id)::DOUBLE AS metric_value
    FROM range(DATE '2022-04-25', DATE '2022-08-01', INTERVAL 1 DAY) AS days (bucket_start)
    LEFT JOIN customer_transactions ON tx_datetime::DATE = bucket_start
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
        PARTITION BY dayname(bucket_start)
        ORDER BY bucket_start
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT bucket_start, metric_value, training_avg, anomaly_score,
       bucket_start >= '2022-07-25' AND (anomaly_score < -3 OR metric_value = 0) AS is_anomalous
FROM scored
