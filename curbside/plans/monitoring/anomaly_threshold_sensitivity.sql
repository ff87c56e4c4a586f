WITH points AS (
    SELECT DISTINCT * FROM metric_history WHERE metric_value IS NOT NULL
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
        PARTITION BY full_table_name, column_name, metric_name
        ORDER BY bucket_start NULLS LAST, bucket_end, id, updated_at
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT id, updated_at, full_table_name, column_name, metric_name,
       metric_value AS latest_metric_value, training_avg AS metric_avg,
       training_stddev AS metric_stddev, anomaly_score,
       abs(anomaly_score) >= 1.5 AS is_anomaly_1_5, abs(anomaly_score) >= 2 AS is_anomaly_2,
       abs(anomaly_score) >= 2.5 AS is_anomaly_2_5, abs(anomaly_score) >= 3 AS is_anomaly_3,
       abs(anomaly_score) >= 3.5 AS is_anomaly_3_5, abs(anomaly_score) >= 4 AS is_anomaly_4,
       abs(anomaly_score) >= 4.5 AS is_anomaly_4_5
FROM scored
WHERE bucket_end >= '2022-07-25' AND abs(anomaly_score) >= 1.5
