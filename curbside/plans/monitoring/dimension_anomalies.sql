WITH counted AS (
    SELECT coalesce(order_currency, 'NULL') || '; ' || coalesce(order_channel, 'NULL')
               AS dimension_value,
           order_ts::DATE::TIMESTAMP AS bucket_start, count(*) AS orders
    FROM order_header
    WHERE order_ts >= '2022-07-18' AND order_ts < '2022-08-01'
    GROUP BY 1, 2
), grid AS (
    SELECT dimension_value,
           unnest(range(min(bucket_start), TIMESTAMP '2022-08-01', INTERVAL 1 DAY)) AS bucket_start
    FROM counted GROUP BY 1
), points AS (
    SELECT dimension_value, bucket_start, coalesce(orders, 0)::DOUBLE AS metric_value
    FROM grid LEFT JOIN counted USING (dimension_value, bucket_start)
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
        PARTITION BY dimension_value
        ORDER BY bucket_start
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT dimension_value, bucket_start, metric_value, training_avg, anomaly_score,
       coalesce(abs(anomaly_score) > 3 AND bucket_start >= '2022-07-30', false) AS is_anomalous
FROM scored
