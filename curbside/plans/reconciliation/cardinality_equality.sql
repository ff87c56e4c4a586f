WITH a AS (
    SELECT customer_id, count(*) AS num_rows FROM order_header
    WHERE strftime(order_ts, '%Y-%m') = '2022-06' GROUP BY 1
), b AS (
    SELECT customer_id, count(*) AS num_rows FROM order_header
    WHERE strftime(loaded_at, '%Y-%m') = '2022-06' GROUP BY 1
)
SELECT 'a' AS side, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b', * FROM (FROM b EXCEPT FROM a)
