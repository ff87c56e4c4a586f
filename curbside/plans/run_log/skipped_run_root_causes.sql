WITH RECURSIVE skipped AS (
    SELECT * FROM run_results WHERE lower(status) = 'skipped'
), edges AS (
    SELECT invocation_id, model_execution_id, unique_id, unnest(depends_on_nodes) AS parent,
           count(*) OVER (PARTITION BY invocation_id) AS longest_path
    FROM skipped
), paths AS (
    SELECT invocation_id, model_execution_id, unique_id, model_execution_id AS cause_execution_id,
           unique_id AS cause_unique_id, 0 AS hops
    FROM run_results WHERE lower(status) IN ('error', 'runtime error')
    UNION
    SELECT edges.invocation_id, edges.model_execution_id, edges.unique_id, cause_execution_id,
           cause_unique_id, hops + 1
    FROM paths JOIN edges
      ON edges.invocation_id = paths.invocation_id AND edges.parent = paths.unique_id
    WHERE hops < longest_path
)
SELECT model_execution_id, skipped.unique_id, cause_execution_id, cause_unique_id, min(hops) AS hops
FROM skipped LEFT JOIN paths USING (model_execution_id)
GROUP BY ALL
