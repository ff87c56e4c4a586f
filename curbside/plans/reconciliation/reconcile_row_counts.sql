WITH counts AS (
    SELECT count(*) FILTER (order_ts BETWEEN '2022-06-01' AND '2022-07-01') AS sold,
           count(*) FILTER (loaded_at BETWEEN '2022-06-01' AND '2022-07-01') AS loaded,
           count(*) FILTER (order_ts::DATE = '2022-06-01') AS sold_on_day,
           count(*) FILTER (loaded_at::DATE = '2022-06-01') AS loaded_on_day,
           count(*) AS orders,
           (SELECT count(*) FROM order_detail) AS lines,
           (SELECT count(*) FROM customer_transactions
            WHERE tx_datetime BETWEEN '2022-06-01' AND '2022-07-01') AS payments
    FROM order_header
), compared (comparison, source_count, target_count) AS (
    SELECT 'sold_vs_loaded', sold, loaded FROM counts
    UNION ALL SELECT 'sold_vs_loaded_day', sold_on_day, loaded_on_day FROM counts
    UNION ALL SELECT 'orders_vs_payments', sold, payments FROM counts
    UNION ALL SELECT 'orders_vs_lines', orders, lines FROM counts
    UNION ALL SELECT 'orders_vs_staged', sold, sold FROM counts
)
SELECT * FROM compared WHERE source_count != target_count
