WITH latest AS (
    SELECT * FROM metric_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), points AS (
    SELECT * FROM latest WHERE metric_type = 'row_count' AND metric_value IS NOT NULL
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
        PARTITION BY full_table_name, column_name, metric_name, dimension,
                     dimension_value, metric_properties
        ORDER BY bucket_end, id
        ROWS UNBOUNDED PRECEDING
    )
), ranged AS (
    SELECT *,
           if(anomaly_score IS NULL, NULL,
              greatest(least(training_avg - 3 * training_stddev, 0.8 * training_avg), 0)) AS low,
           if(anomaly_score IS NULL, NULL,
              greatest(training_avg + 3 * training_stddev, 1.2 * training_avg)) AS high
    FROM scored
)
SELECT id, full_table_name, dimension_value, bucket_end, metric_value, anomaly_score,
       anomaly_score IS NOT NULL
           AND bucket_end > max(bucket_end) OVER monitor - INTERVAL 2 DAY
           AND (metric_value = 0 OR abs(anomaly_score) > 3
                AND (metric_value > 1.2 * training_avg OR metric_value < 0.8 * training_avg))
           AS is_anomalous,
       if(is_anomalous, lag(low) OVER (series ORDER BY bucket_end, id), low) AS min_value,
       if(is_anomalous, lag(high) OVER (series ORDER BY bucket_end, id), high) AS max_value
FROM ranged
WINDOW monitor AS (PARTITION BY full_table_name, metric_properties), series AS (
    PARTITION BY full_table_name, column_name, metric_name, dimension, dimension_value,
                 metric_properties
)
