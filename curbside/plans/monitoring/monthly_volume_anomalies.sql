WITH events AS (
    SELECT 'order_header' AS table_name, order_ts AS moment FROM order_header
    UNION ALL SELECT 'customer_loyalty', sign_up_date::TIMESTAMP FROM customer_loyalty
), buckets AS (
    SELECT DISTINCT table_name, bucket_period,
           date_trunc(bucket_period, DATE '2022-08-01' - back::INT)::TIMESTAMP AS bucket_start,
           bucket_start + ('1 ' || bucket_period)::INTERVAL AS bucket_end
    FROM (VALUES ('order_header', 140), ('customer_loyalty', 720)) AS monitored (table_name, n_days),
         (VALUES ('week'), ('month')) AS periods (bucket_period),
         range(1, n_days + 1) AS training (back)
), points AS (
    SELECT buckets.*, date_diff('hour', bucket_start, bucket_end)::INT AS bucket_duration_hours,
           count(moment)::DOUBLE AS metric_value
    FROM buckets LEFT JOIN events
      ON events.table_name = buckets.table_name AND moment >= bucket_start AND moment < bucket_end
    GROUP BY ALL
), scored AS (
    SELECT *,
           avg(metric_value) OVER so_far AS training_avg,
           CASE WHEN count(*) OVER so_far = 1 THEN NULL
                WHEN min(metric_value) OVER so_far = max(metric_value) OVER so_far THEN 0
                ELSE round((metric_value - training_avg) / stddev_samp(metric_value) OVER so_far, 6)
           END AS anomaly_score
    FROM points
    WINDOW so_far AS (PARTITION BY table_name, bucket_period ORDER BY bucket_start)
)
SELECT *, coalesce(abs(anomaly_score) > 3 AND bucket_end = '2022-08-01', false) AS is_anomalous
FROM scored
