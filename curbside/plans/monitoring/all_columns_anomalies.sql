WITH measured AS (
    SELECT order_ts::DATE::TIMESTAMP AS bucket_start,
           (count(*) - count(COLUMNS('^(order_[^i].*|served_ts|loaded_at)$')))::DOUBLE
               AS "\1 null_count",
           avg(COLUMNS('^(order_amount|order_total)$')) AS "\1 average",
           sum((coalesce(COLUMNS('^(order_amount|order_total)$'), 0) = 0)::DOUBLE)
               AS "\1 zero_count",
           avg(length(COLUMNS('^(served_ts|order_(channel|currency|tax_amount|discount_amount))$')))
               AS "\1 average_length",
           sum(regexp_full_match(
               coalesce(
                   COLUMNS('^(served_ts|order_(channel|currency|tax_amount|discount_amount))$'), ''
               ),
               '(?i) *|null'
           )::DOUBLE) AS "\1 missing_count"
    FROM order_header
    WHERE order_ts >= '2022-07-18' AND order_ts < '2022-08-01'
    GROUP BY 1
), points AS (
    UNPIVOT measured ON COLUMNS(* EXCLUDE (bucket_start)) INTO NAME label VALUE metric_value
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
        PARTITION BY label
        ORDER BY bucket_start
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS metric_name,
       bucket_start, metric_value, training_avg, anomaly_score,
       coalesce(abs(anomaly_score) > 3, false)
           AND bucket_start >= max(bucket_start) OVER () - INTERVAL 1 DAY AS is_anomalous
FROM scored
