WITH stored AS (
    SELECT DISTINCT column_state_id, full_table_name, column_name, data_type, detected_at
    FROM column_snapshots WHERE detected_at < '2022-06-01'
    QUALIFY detected_at = max(detected_at) OVER (PARTITION BY upper(full_table_name))
), listing AS (
    SELECT DISTINCT column_state_id, full_table_name, column_name, data_type, detected_at
    FROM column_snapshots
    QUALIFY detected_at = max(detected_at) OVER (PARTITION BY upper(full_table_name))
)
SELECT *, 'kept' AS action FROM stored SEMI JOIN listing USING (column_state_id)
UNION ALL
SELECT *, 'deleted' FROM stored ANTI JOIN listing USING (column_state_id)
UNION ALL
SELECT *, 'inserted' FROM listing ANTI JOIN stored USING (column_state_id)
