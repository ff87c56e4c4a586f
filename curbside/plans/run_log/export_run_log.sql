SELECT unique_id, model_execution_id, generated_at, created_at, status, message, execution_time,
       full_refresh, compiled_code
FROM (
    SELECT DISTINCT ON (unique_id) * FROM run_results
    ORDER BY generated_at DESC, model_execution_id DESC
)
WHERE created_at > '2022-07-25' AND created_at <= '2022-08-01' AND resource_type != 'source'
