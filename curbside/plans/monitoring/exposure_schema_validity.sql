WITH listed AS (
    SELECT upper(full_table_name) AS full_table_name, detected_at,
           upper(column_name) AS column_name, min(lower(data_type)) AS data_type,
           min(ordinal_position) AS ordinal_position
    FROM column_snapshots
    GROUP BY 1, 2, 3
), newest AS (
    FROM listed QUALIFY detected_at = max(detected_at) OVER (PARTITION BY full_table_name)
), needs AS (
    SELECT DISTINCT upper(full_table_name) AS full_table_name, upper(column_name) AS column_name,
           metric_name AS exposure,
           CASE WHEN metric_name IN ('min', 'max', 'average', 'zero_count', 'standard_deviation')
                    THEN 'numeric'
                WHEN metric_name IN ('min_length', 'max_length', 'average_length', 'missing_count')
                    THEN 'string' END AS needed_type
    FROM metric_history
    WHERE column_name IS NOT NULL
)
SELECT needs.*, data_type, if(detected_at IS NULL, 'missing', 'wrong_type') AS error
FROM needs LEFT JOIN newest USING (full_table_name, column_name)
WHERE full_table_name IN (SELECT full_table_name FROM newest)
  AND (detected_at IS NULL
       OR needed_type = 'string' AND data_type != 'string'
       OR needed_type = 'numeric' AND data_type NOT IN
          ('int', 'bigint', 'smallint', 'tinyint', 'long', 'short', 'float', 'double', 'decimal'))
