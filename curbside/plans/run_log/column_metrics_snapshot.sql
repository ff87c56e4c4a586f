WITH numbers AS (
    SELECT execution_time, rows_affected::DOUBLE AS rows_affected, failures::DOUBLE AS failures
    FROM run_results
), texts AS (
    SELECT * EXCLUDE (
        created_at, execution_time, rows_affected, full_refresh, failures, depends_on_nodes, node,
        invocation
    )
    FROM run_results
), measured AS (
    SELECT (count(*) - count(COLUMNS('(.*)')))::DOUBLE AS "\1 null_count" FROM run_results
    UNION ALL BY NAME
    SELECT min(COLUMNS('(.*)')) AS "\1 min", max(COLUMNS('(.*)')) AS "\1 max",
           avg(COLUMNS('(.*)')) AS "\1 average", sum(COLUMNS('(.*)')) AS "\1 sum",
           stddev_samp(COLUMNS('(.*)')) AS "\1 standard_deviation",
           var_samp(COLUMNS('(.*)')) AS "\1 variance",
           count(if(coalesce(COLUMNS('(.*)'), 0) = 0, 1, NULL))::DOUBLE AS "\1 zero_count"
    FROM numbers
    UNION ALL BY NAME
    SELECT min(length(COLUMNS('(.*)')))::DOUBLE AS "\1 min_length",
           max(length(COLUMNS('(.*)')))::DOUBLE AS "\1 max_length",
           avg(length(COLUMNS('(.*)'))) AS "\1 average_length",
           count(if(regexp_full_match(coalesce(COLUMNS('(.*)'), ''), '(?i) *|null'), 1, NULL))::DOUBLE
               AS "\1 missing_count"
    FROM texts
    UNION ALL BY NAME
    SELECT count(*) FILTER (full_refresh)::DOUBLE AS "full_refresh count_true",
           count(*) FILTER (full_refresh IS NOT TRUE)::DOUBLE AS "full_refresh count_false"
    FROM run_results
), metrics AS (
    SELECT split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS metric_name,
           metric_value
    FROM (UNPIVOT measured ON COLUMNS(*) INTO NAME label VALUE metric_value)
), shares AS (
    SELECT column_name, replace(metric_name, 'count', 'percent') AS name, metric_value AS part,
           (SELECT count(*) FROM run_results) AS total
    FROM metrics
    WHERE metric_name IN ('null_count', 'zero_count', 'missing_count') AND total > 0
)
FROM metrics
UNION ALL
SELECT column_name, name, floor(100000 * part / total + 0.5) / 1000 FROM shares
UNION ALL
SELECT column_name, 'not_' || name, floor(100000 * (total - part) / total + 0.5) / 1000 FROM shares
