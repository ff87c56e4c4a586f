WITH buckets AS (
    SELECT range AS bucket_start, range + INTERVAL 12 HOUR AS bucket_end
    FROM range(TIMESTAMP '2022-07-17', TIMESTAMP '2022-07-31 12:00:00', INTERVAL 12 HOUR)
), app AS (
    SELECT date_trunc('second', order_ts) AS moment FROM order_header
    WHERE order_channel = 'app' AND order_ts >= '2022-07-10'
), updates AS (
    SELECT moment, date_diff('second', lag(moment) OVER (ORDER BY moment), moment) AS gap FROM app
), points AS (
    SELECT 'row_count' AS metric_name, bucket_start, count(moment)::DOUBLE AS metric_value
    FROM buckets LEFT JOIN app ON moment >= bucket_start AND moment < bucket_end
    GROUP BY bucket_start
    UNION ALL
    SELECT 'freshness', bucket_start,
           greatest(
               max(gap) FILTER (moment >= bucket_start),
               date_diff('second', max(moment), bucket_end)
           )
    FROM buckets JOIN updates ON moment < bucket_end
    GROUP BY bucket_start, bucket_end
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
        PARTITION BY metric_name
        ORDER BY bucket_start
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT metric_name, bucket_start, metric_value, training_avg, anomaly_score,
       coalesce(
           bucket_start >= '2022-07-29 12:00:00'
               AND (anomaly_score > 3 OR metric_name = 'row_count' AND anomaly_score < -3),
           false
       ) AS is_anomalous
FROM scored
