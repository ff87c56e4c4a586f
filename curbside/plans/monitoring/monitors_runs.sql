SELECT full_table_name, column_name, metric_name, metric_properties,
       min(bucket_end) AS first_bucket_end, max(bucket_end) AS last_bucket_end
FROM metric_history
GROUP BY ALL
