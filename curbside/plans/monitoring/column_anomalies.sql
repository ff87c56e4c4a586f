WITH measured AS (
    SELECT coalesce(order_currency, 'NULL') AS dimension_value,
           order_ts::DATE::TIMESTAMP AS bucket_start,
           (count(*) - count(order_total))::DOUBLE AS null_count,
           floor(100000 * null_count / count(*) + 0.5) / 1000 AS null_percent,
           count(*) FILTER (coalesce(order_total, 0) = 0)::DOUBLE AS zero_count,
           floor(100000 * zero_count / count(*) + 0.5) / 1000 AS zero_percent,
           min(order_total)::DOUBLE AS min, max(order_total)::DOUBLE AS max,
           avg(order_total) AS average, stddev_samp(order_total) AS standard_deviation,
           var_samp(order_total) AS variance
    FROM order_header
    WHERE order_ts >= '2022-07-18' AND order_ts < '2022-08-01'
    GROUP BY 1, 2
), points AS (
    UNPIVOT measured ON COLUMNS(* EXCLUDE (dimension_value, bucket_start))
    INTO NAME metric_name VALUE metric_value
), scored AS (
    SELECT *,
           avg(metric_value) OVER so_far AS training_avg,
           count(*) OVER so_far AS training_set_size,
           CASE WHEN count(*) OVER so_far = 1 THEN NULL
                -- Equal figures can differ in their last digits once computed as doubles.
                WHEN stddev_samp(metric_value) OVER so_far <= 1e-12 * abs(training_avg) THEN 0
                ELSE stddev_samp(metric_value) OVER so_far END AS training_stddev,
           CASE WHEN training_stddev = 0 THEN 0
                ELSE round((metric_value - training_avg) / training_stddev, 6) END AS anomaly_score
    FROM points
    WINDOW so_far AS (
        PARTITION BY dimension_value, metric_name
        ORDER BY bucket_start
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT dimension_value, metric_name, bucket_start, metric_value, training_avg, anomaly_score,
       coalesce(abs(anomaly_score) > 3, false)
           AND bucket_start >= max(bucket_start) OVER () - INTERVAL 1 DAY AS is_anomalous
FROM scored
