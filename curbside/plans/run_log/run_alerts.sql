SELECT model_execution_id AS alert_id,
       CASE resource_type WHEN 'test' THEN test_type WHEN 'source' THEN 'source_freshness'
            ELSE 'model' END AS alert_type,
       unique_id, try_strptime(generated_at, '%Y-%m-%d %H:%M:%S') AS detected_at, status, message,
       failures, node.schema_name, node.owner, node.tags
FROM run_results
WHERE resource_type = 'test' AND test_type IN ('data_test', 'anomaly_detection', 'schema_change')
          AND lower(status) NOT IN ('pass', 'skipped')
   OR resource_type IN ('model', 'snapshot') AND node IS NOT NULL
          AND lower(status) NOT IN ('success', 'skipped')
   OR resource_type = 'source' AND node IS NOT NULL AND lower(status) != 'pass'
