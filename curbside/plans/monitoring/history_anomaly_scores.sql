WITH latest AS (
    SELECT * FROM metric_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), points AS (
    SELECT * FROM latest
    WHERE metric_value IS NOT NULL AND bucket_end > '2022-07-18' AND bucket_end <= '2022-08-01'
      AND coalesce(bucket_start, bucket_end)::DATE != '2022-07-24'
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
)
SELECT id, full_table_name, metric_name, bucket_end, metric_value, training_set_size, training_avg,
       training_stddev, anomaly_score,
       CASE WHEN training_avg - 3 * training_stddev < 0 AND metric_name NOT IN
                 ('min', 'max', 'average', 'standard_deviation', 'variance', 'sum') THEN 0
            ELSE training_avg - 3 * training_stddev END AS min_metric_value,
       training_avg + 3 * training_stddev AS max_metric_value
FROM scored
