WITH listed AS (
    SELECT upper(full_table_name) AS full_table_name, detected_at,
           upper(column_name) AS column_name, min(lower(data_type)) AS data_type,
           min(ordinal_position) AS ordinal_position
    FROM column_snapshots
    GROUP BY 1, 2, 3
), steps AS (
    SELECT *, lag(detected_at) OVER (PARTITION BY full_table_name ORDER BY detected_at) AS earlier
    FROM (SELECT DISTINCT full_table_name, detected_at FROM listed)
    QUALIFY earlier IS NOT NULL
), old AS (
    SELECT steps.full_table_name, steps.detected_at, column_name, data_type AS pre_data_type,
           true AS was_listed
    FROM steps JOIN listed
      ON listed.full_table_name = steps.full_table_name AND listed.detected_at = steps.earlier
), new AS (
    SELECT full_table_name, detected_at, column_name, data_type, true AS is_listed
    FROM steps JOIN listed USING (full_table_name, detected_at)
)
SELECT full_table_name, detected_at, column_name,
       CASE WHEN was_listed IS NULL THEN 'column_added' WHEN is_listed IS NULL THEN 'column_removed'
            WHEN data_type != pre_data_type THEN 'type_changed' END AS change_type,
       data_type, pre_data_type,
       'Column ' || column_name
           || CASE WHEN was_listed IS NULL THEN ' is new.' WHEN is_listed IS NULL THEN ' is gone.'
                   ELSE ' went from ' || pre_data_type || ' to ' || data_type || '.' END
           AS description
FROM old FULL JOIN new USING (full_table_name, detected_at, column_name)
WHERE change_type IS NOT NULL
