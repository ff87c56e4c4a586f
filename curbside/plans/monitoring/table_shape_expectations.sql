WITH listed AS (
    SELECT upper(full_table_name) AS full_table_name, detected_at,
           upper(column_name) AS column_name, min(lower(data_type)) AS data_type,
           min(ordinal_position) AS ordinal_position
    FROM column_snapshots
    GROUP BY 1, 2, 3
), snapshots AS (
    SELECT full_table_name, detected_at,
           list(column_name ORDER BY ordinal_position, column_name) AS names,
           min(data_type) FILTER (column_name = 'ID') AS id_type
    FROM listed GROUP BY ALL
), tables AS (
    SELECT full_table_name, last(names ORDER BY detected_at) AS now,
           first(names ORDER BY detected_at) AS at_first,
           last(id_type ORDER BY detected_at) AS id_type
    FROM snapshots GROUP BY ALL
)
SELECT full_table_name, len(now) AS column_count, now[1] = 'ID' AS id_is_first,
       list_has_all(now, ['ID', 'UPDATED_AT']) AS has_required,
       NOT list_contains(now, 'TMP_COPY') AS lacks_forbidden,
       len(now) BETWEEN 5 AND 12 AS count_in_range, len(now) = len(at_first) AS same_count,
       list_sort(now) = list_sort(at_first) AS same_set, now = at_first AS same_order,
       coalesce(id_type IN ('int', 'bigint'), true) AS id_type_ok
FROM tables
