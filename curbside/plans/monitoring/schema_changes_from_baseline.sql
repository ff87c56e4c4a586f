WITH listed AS (
    SELECT upper(full_table_name) AS full_table_name, detected_at,
           upper(column_name) AS column_name, min(lower(data_type)) AS data_type,
           min(ordinal_position) AS ordinal_position
    FROM column_snapshots
    GROUP BY 1, 2, 3
), baseline AS (
    FROM listed QUALIFY detected_at = min(detected_at) OVER (PARTITION BY full_table_name)
), newest AS (
    FROM listed QUALIFY detected_at = max(detected_at) OVER (PARTITION BY full_table_name)
)
SELECT full_table_name, string_split(full_table_name, '.')[1] AS database_name,
       string_split(full_table_name, '.')[2] AS schema_name,
       string_split(full_table_name, '.')[3] AS table_name, column_name,
       if(newest.detected_at IS NULL, 'column_removed', 'type_changed') AS change_type,
       newest.data_type, baseline.data_type AS pre_data_type
FROM baseline LEFT JOIN newest USING (full_table_name, column_name)
WHERE newest.detected_at IS NULL OR newest.data_type != baseline.data_type
