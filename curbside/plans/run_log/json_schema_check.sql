WITH parsed AS (
    SELECT model_execution_id, adapter_response, try_cast(adapter_response AS JSON) AS doc
    FROM run_results WHERE adapter_response IS NOT NULL
)
SELECT model_execution_id, adapter_response, if(doc IS NULL, 'invalid_json', 'schema') AS reason
FROM parsed
WHERE NOT coalesce(
    json_type(doc) = 'OBJECT'
    AND (doc -> 'code')::VARCHAR IN ('"SUCCESS"', '"ERROR"')
    AND regexp_full_match((doc -> 'query_id')::VARCHAR, '"q-[0-9a-f]{8}"')
    AND CASE WHEN coalesce(json_type(doc, '$.rows_affected'), 'NULL') = 'NULL' THEN true
             ELSE json_type(doc, '$.rows_affected') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  AND try_cast(doc ->> 'rows_affected' AS DOUBLE) >= 0
                  AND try_cast(doc ->> 'rows_affected' AS DOUBLE) % 1 = 0 END
    AND coalesce(json_type(doc, '$.warnings'), 'ARRAY') = 'ARRAY'
    AND len([
        w FOR w IN json_extract(doc, '$.warnings[*]')
        IF json_type(w) != 'VARCHAR' OR length(w ->> '$') NOT BETWEEN 1 AND 200
    ]) = 0,
    false
)
