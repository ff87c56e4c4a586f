SELECT model_execution_id, resource_type, unique_id, invocation_id, generated_at, status,
       full_refresh, execution_time, node.schema_name, node.owner,
       if(is_model, coalesce(materialization, node.materialization), materialization)
           AS materialization,
       if(is_model, row_number() OVER backwards, NULL) AS model_invocation_reverse_index,
       if(is_model, invocation_id = first_value(invocation_id) OVER whole_day, NULL)
           AS is_the_first_invocation_of_the_day,
       if(is_model, invocation_id = last_value(invocation_id) OVER whole_day, NULL)
           AS is_the_last_invocation_of_the_day
FROM (SELECT *, resource_type = 'model' AS is_model FROM run_results)
WHERE resource_type IN ('model', 'lookup', 'snapshot') AND node IS NOT NULL
WINDOW backwards AS (
           PARTITION BY is_model, unique_id ORDER BY generated_at DESC, model_execution_id DESC
       ),
       whole_day AS (
           PARTITION BY is_model, generated_at[:10] ORDER BY generated_at, model_execution_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
       )
