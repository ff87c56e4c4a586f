WITH latest AS (
    SELECT * FROM metric_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), points AS (
    SELECT *, max(bucket_end) OVER (PARTITION BY full_table_name, column_name, metric_name)
               AS newest
    FROM latest WHERE metric_value IS NOT NULL AND bucket_end > '2022-07-18'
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
), summary AS (
    SELECT full_table_name, column_name, metric_name, count(anomaly_score) AS scored_points,
           count(*) FILTER (
               bucket_end > newest - INTERVAL 2 DAY AND (anomaly_score > 3 OR anomaly_score < -3
                   AND metric_name NOT IN ('freshness', 'event_freshness'))
           ) AS failures,
           last(scored ORDER BY bucket_end, id) FILTER (anomaly_score IS NOT NULL) AS point
    FROM scored
    GROUP BY ALL
)
SELECT * EXCLUDE (point), if(failures > 0, 'fail', 'pass') AS status,
       point.metric_value AS latest_value, point.training_avg AS latest_average,
       coalesce(
           'Latest ' || concat_ws(
               ' ', metric_name, 'of ' || column_name,
               'where ' || point.dimension || ' is ' || point.dimension_value
           ) || ': ' || round(latest_value::DECIMAL(38, 7), 3)
             || ', against an average of ' || round(latest_average::DECIMAL(38, 7), 3) || '.',
           'Too few values so far to judge.'
       ) AS description
FROM summary
