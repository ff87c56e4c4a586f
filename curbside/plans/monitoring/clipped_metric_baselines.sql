WITH RECURSIVE latest AS (
    SELECT * FROM metric_history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), series AS (
    SELECT full_table_name, column_name, metric_name, dimension, dimension_value, metric_properties,
           list(metric_value) AS kept
    FROM latest WHERE metric_value IS NOT NULL GROUP BY ALL
), passes AS (
    SELECT *, len(kept) AS size, 0 AS rounds FROM series
    UNION ALL
    SELECT * EXCLUDE (mean, spread, inliers) REPLACE (inliers AS kept, rounds + 1 AS rounds)
    FROM (
        SELECT *, list_filter(kept, lambda v: round(abs(v - mean) / spread, 6) <= 3) AS inliers
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(inliers) < len(kept)
)
SELECT full_table_name, column_name, metric_name, dimension, dimension_value, metric_properties,
       rounds, len(kept) AS kept_count, size - len(kept) AS excluded_count,
       list_avg(kept) AS baseline_avg, list_stddev_samp(kept) AS baseline_stddev
FROM passes
QUALIFY rounds = max(rounds) OVER (
    PARTITION BY full_table_name, column_name, metric_name, dimension, dimension_value,
                 metric_properties
)
