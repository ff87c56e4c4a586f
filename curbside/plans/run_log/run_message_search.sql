SELECT model_execution_id,
       coalesce(
           [p FOR p IN range(1, length(message))
            IF regexp_full_match(message[p:p + 4], 'E[0-9]{4}')][1], 0
       )::INT AS first_code_at,
       coalesce(
           [p FOR p IN range(16, length(message))
            IF regexp_full_match(message[p:p + 4], '[Ee][0-9]{4}')][2], 0
       )::INT AS second_code_at,
       contains(lower(message), 'timeout') AS mentions_timeout,
       string_split(unique_id, '.')[2] AS team,
       resource_type || '; ' || coalesce(test_type, 'NULL') || '; ' || status AS label
FROM run_results
WHERE message IS NOT NULL
