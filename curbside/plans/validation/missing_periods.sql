WITH days AS (
    SELECT unnest(range(min(order_ts)::DATE, max(order_ts)::DATE, INTERVAL 1 DAY)) FROM order_header
    EXCEPT SELECT order_ts::DATE FROM order_header
), hours AS (
    SELECT * FROM range(TIMESTAMP '2022-03-01', TIMESTAMP '2022-08-01', INTERVAL 1 HOUR)
    WHERE hour(range) BETWEEN 8 AND 22
    EXCEPT SELECT date_trunc('hour', order_ts) FROM order_header
), slots AS (
    SELECT unnest(range(min(tx_datetime)::DATE, max(tx_datetime)::DATE, INTERVAL 3 HOUR))
    FROM customer_transactions
    EXCEPT SELECT time_bucket(INTERVAL 3 HOUR, tx_datetime) FROM customer_transactions
)
SELECT 'order_days' AS check_name, #1 AS period_start FROM days
UNION ALL SELECT 'order_hours', * FROM hours
UNION ALL SELECT 'transaction_slots', * FROM slots
