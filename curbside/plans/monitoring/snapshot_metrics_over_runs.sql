WITH runs AS (
    FROM generate_series(TIMESTAMP '2022-07-18', TIMESTAMP '2022-08-01', INTERVAL 1 DAY)
        AS runs (bucket_end)
), visible AS (
    SELECT 'order_header' AS table_name, bucket_end, order_total AS amount, true AS is_row
    FROM runs JOIN order_header ON loaded_at < bucket_end
    UNION ALL
    SELECT 'order_detail', bucket_end, price, true
    FROM order_detail
    LEFT JOIN (SELECT order_id, min(loaded_at) AS first_load FROM order_header GROUP BY 1)
        USING (order_id)
    JOIN runs ON first_load IS NULL OR first_load < bucket_end
), measured AS (
    SELECT table_name, bucket_end, count(is_row)::DOUBLE AS row_count,
           (count(is_row) - count(amount))::DOUBLE AS null_count,
           floor(100000 * null_count / nullif(row_count, 0) + 0.5) / 1000 AS null_percent,
           min(amount)::DOUBLE AS min, max(amount)::DOUBLE AS max, avg(amount) AS average
    FROM (FROM runs, (VALUES ('order_header'), ('order_detail')) AS monitored (table_name))
    LEFT JOIN visible USING (table_name, bucket_end)
    GROUP BY 1, 2
), scored AS (
    SELECT table_name, metric_name, bucket_end, metric_value,
           avg(metric_value) OVER so_far AS training_avg,
           CASE WHEN count(*) OVER so_far = 1 THEN NULL
                WHEN min(metric_value) OVER so_far = max(metric_value) OVER so_far THEN 0
                ELSE round((metric_value - training_avg) / stddev_samp(metric_value) OVER so_far, 6)
           END AS anomaly_score
    FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name, bucket_end))
          INTO NAME metric_name VALUE metric_value)
    WINDOW so_far AS (
        PARTITION BY table_name, metric_name ORDER BY bucket_end RANGE INTERVAL 13 DAY PRECEDING
    )
)
SELECT *, coalesce(abs(anomaly_score) > 3, false) AS is_anomalous FROM scored
