WITH newest (source_table, max_loaded_at) AS (
    SELECT 'order_header', max(order_ts) FROM order_header WHERE order_ts <= '2022-08-01'
    UNION ALL
    SELECT 'customer_transactions', max(tx_datetime) FROM customer_transactions
    WHERE tx_datetime <= '2022-08-01'
    UNION ALL
    SELECT 'run_results', max(created_at) FROM run_results WHERE created_at <= '2022-08-01'
    UNION ALL
    SELECT 'column_snapshots', max(detected_at) FROM column_snapshots
    WHERE detected_at <= '2022-08-01'
)
SELECT *, date_diff('microsecond', max_loaded_at, TIMESTAMP '2022-08-01') / 1e6 AS age_seconds,
       CASE WHEN age_seconds <= 10800 THEN 'pass' WHEN age_seconds <= 43200 THEN 'warn'
            ELSE 'error' END AS status
FROM newest
